"""FFT kernels that compute each signal's profit under every circular time shift.

The profits are the circular cross-correlation of each signal with the gains, so `m` shifts cost
`O(m log m)` rather than `O(m^2)`. A series too long for one task is split into blocks, which makes
the correlation two-dimensional. It runs in three bounded stages separated by transposes: transform
each block, correlate across blocks within each frequency band, and inverse-transform each block
of shifts.

A packed *step* contains its index, the gain from holding a position during it, and a bitmask of
the signals that hold one.
"""

import math

import numpy as np

PACKETS_TYPE = "array<struct<receiver: bigint, values: array<double>>>"
COUNTS_TYPE = "array<struct<own: bigint, by_any: bigint>>"
# Approximate amount of a series' data in one frequency band, measured in blocks.
BLOCKS_PER_BAND = 2


def shifted_profits(steps: np.ndarray, signals: int) -> np.ndarray:
    """Return the profit under each circular shift of a whole series, with one row per signal."""
    length = len(steps) // 3
    spectra = np.fft.rfft(_to_dense_rows(steps, length, signals))
    return np.fft.irfft(spectra[0].conj() * spectra[1:], length)


def block_spectra(
    steps: np.ndarray, signals: int, size: int, blocks: int
) -> list[dict]:
    """Return the FFT of a block of `size` steps, zero-padded to `2 * size`, as one packet per band.

    To unroll the circular shift, the series must contain the signals twice in succession and the
    gains once.
    """
    spectra = np.fft.rfft(_to_dense_rows(steps, size, signals), 2 * size)
    # `correlate_band` relies on every band starting at an even frequency bin.
    width = 2 * math.ceil((size + 1) * BLOCKS_PER_BAND / blocks / 2)
    return _to_packets(
        spectra[:, start : start + width] for start in range(0, size + 1, width)
    )


def correlate_band(packets: list[dict], signals: int, blocks: int) -> list[dict]:
    """Correlate one frequency band across all blocks and return one packet per block of shifts."""
    width = len(packets[0]["values"]) // 2 // (1 + signals)
    spectra = np.zeros((2 * blocks, 1 + signals, width), complex)
    for packet in packets:
        spectra[packet["sender"]] = packet["values"].view(complex).reshape(-1, width)
    # Each gains block overlaps two signal blocks. Delaying the second negates its odd bins.
    frames = spectra[:, 1:] + np.roll(spectra[:, 1:], -1, axis=0) * (-1) ** np.arange(
        width
    )
    cross_spectra = np.fft.fft(spectra[:, :1], axis=0).conj() * np.fft.fft(
        frames, axis=0
    )
    return _to_packets(np.fft.ifft(cross_spectra, axis=0)[:blocks])


def block_profits(packets: list[dict], signals: int, num_shifts: int) -> np.ndarray:
    """Inverse-transform one block's bands into its first `num_shifts` profits, a row per signal."""
    sorted_packets = sorted(packets, key=lambda packet: packet["sender"])
    bands = [
        packet["values"].view(complex).reshape(signals, -1) for packet in sorted_packets
    ]
    return np.fft.irfft(np.hstack(bands))[:, :num_shifts]


def count_exceedances(
    profits: np.ndarray, baseline: np.ndarray, thresholds: np.ndarray
) -> list[dict]:
    """Count the shifts whose excess profit over the chance baseline meets each signal's threshold.

    `own` uses that signal's excess profit, and `by_any` uses the maximum across all signals.
    """
    excess = profits - baseline[:, np.newaxis]
    max_excess = np.fmax.reduce(excess)
    return [
        {
            "own": np.count_nonzero(signal_excess >= threshold),
            "by_any": np.count_nonzero(max_excess >= threshold),
        }
        for signal_excess, threshold in zip(excess, thresholds)
    ]


def _to_dense_rows(steps: np.ndarray, length: int, signals: int) -> np.ndarray:
    """Unpack `steps` into a row of gains and then a row per signal, zero-filling missing steps."""
    indices, gains, bitmasks = steps.reshape(-1, 3).T
    rows = np.zeros((1 + signals, length))
    bits = np.arange(signals)[:, np.newaxis]
    rows[:, indices.astype(int)] = np.vstack([gains, bitmasks.astype(int) >> bits & 1])
    return rows


def _to_packets(arrays) -> list[dict]:
    return [
        {"receiver": i, "values": array.ravel().view(float)}
        for i, array in enumerate(arrays)
    ]
