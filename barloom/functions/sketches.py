"""Random-hyperplane (SimHash) sketches of daily returns, one per calendar year."""

import numpy as np
import pyarrow as pa

DAYS = 366
FINGERPRINT_BITS = 256
KEY_BITS = 32
# Daily returns beyond this multiple of the median non-zero absolute return count as outliers.
OUTLIER_FACTOR = 6

SKETCH_TYPE = """struct<
    returns: array<double>, fingerprints: array<array<bigint>>, keys: array<bigint>>"""


def random_hyperplanes(num_orderings: int, seed: int) -> np.ndarray:
    """Generate hyperplanes for a fingerprint and one key per ordering, with one weight per day."""
    shape = (DAYS, FINGERPRINT_BITS + num_orderings * KEY_BITS)
    return np.random.default_rng(seed).standard_normal(shape, np.float32)


def sketch(packed_years: pa.ListArray, hyperplanes: np.ndarray) -> pa.StructArray:
    """Unpack each year's returns into a dense daily vector and compute a sign bit per hyperplane.

    Two vectors at an angle `a` differ in about `a / pi` of their bits. The orderings alternate
    between two views: raw returns, where a spike shared by two symbols dominates, and clipped
    returns, which tolerate a spike on a day that is missing from the other symbol.
    """
    days, values = packed_years.flatten().to_numpy().reshape(-1, 2).T
    row_indices = np.repeat(
        np.arange(len(packed_years)), packed_years.value_lengths().to_numpy() // 2
    )
    returns = np.full((len(packed_years), DAYS), np.nan)
    returns[row_indices, days.astype(int) - 1] = values
    abs_returns = np.where(returns == 0, np.nan, np.abs(returns))
    limit = OUTLIER_FACTOR * np.nanmedian(abs_returns, axis=1, keepdims=True)
    views = np.stack([returns, returns.clip(-limit, limit)], axis=1).reshape(-1, DAYS)
    centred = np.nan_to_num(views - np.nanmean(views, axis=1, keepdims=True))
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    sign_bits = np.packbits(centred.astype(np.float32) @ hyperplanes > 0, axis=1)
    fingerprints, keys = np.split(sign_bits, [FINGERPRINT_BITS // 8], axis=1)
    keys = keys.copy().view(np.uint32).astype(np.int64)
    fields = {
        "returns": returns,
        "fingerprints": fingerprints.copy()
        .view(np.int64)
        .reshape(len(packed_years), 2, -1),
        "keys": np.where(np.arange(keys.shape[1]) % 2, keys[1::2], keys[::2]),
    }
    return pa.StructArray.from_arrays(
        [_to_nested_array(field) for field in fields.values()], list(fields)
    )


def _to_nested_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to nested Arrow lists, mapping NaN to null."""
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    items = _to_nested_array(values.reshape(-1, *values.shape[2:]))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1) * values.shape[1], items)
