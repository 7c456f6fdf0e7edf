"""Multiple strategies, or variants of one, in wide format over the same series.

Starting with separate rows per strategy would multiply the data each window has to sort. A panel
keeps strategies in separate columns through all windows and unpivots them only at the end, where
the rows stream straight into an aggregation or a writer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barloom.functions.columns import case_when
from barloom.operators.series import Segments, Series

# One strategy's columns, keyed by field name. Always includes `price` and `signal`.
Track = Mapping[str, Column]
TrackExpression = Callable[[Track], Column]

# An account needs the signal lagged by one row, or by two if fills are delayed by a row.
SIGNAL_LOOKBACK = 2


@dataclass(frozen=True)
class Panel:
    """Segmented series with their tracks. A null `signal` means that a series lacks the track."""

    segments: Segments
    tracks: Sequence[Track]

    @classmethod
    def of(cls, signals: Series) -> Panel:
        """Create a single-track panel from series that have `price` and `signal` columns."""
        track = {"price": col("price"), "signal": col("signal")}
        return cls(signals.segmented(SIGNAL_LOOKBACK), [track])

    @classmethod
    def joining(cls, panels: Sequence[Panel], columns: Sequence[str]) -> Panel:
        """Union single-track panels that cover different series of the same segments.

        The shared `columns` are preserved. All inputs have the same partitioning, so later
        windows need no further shuffle.
        """
        fields = dict.fromkeys(field for panel in panels for field in panel.tracks[0])
        dfs = [
            panel.segments.with_columns(track).rows.select(
                *dict.fromkeys([*columns, *track])
            )
            for panel in panels
            for track in panel.tracks
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        segments = replace(panels[0].segments, rows=combined_df, is_tiled=False)
        return cls(segments, [{field: col(field) for field in fields}])

    def with_fields(self, **field_exprs: TrackExpression) -> Panel:
        """Add fields to every track, computed from that track's existing fields."""
        return self._extended(Segments.with_columns, field_exprs)

    def with_previous(self, *fields: str) -> Panel:
        """Add `<field>_before`, the value lagged by one row, unless the tracks already have it."""

        def lag_field(field: str) -> TrackExpression:
            return lambda track: self.segments.previous(track[field])

        missing = [field for field in fields if f"{field}_before" not in self.tracks[0]]
        return self.with_fields(
            **{f"{field}_before": lag_field(field) for field in missing}
        )

    def with_running_sum(self, **field_exprs: TrackExpression) -> Panel:
        return self._extended(Segments.with_running_sum, field_exprs)

    def with_running_max(self, **field_exprs: TrackExpression) -> Panel:
        return self._extended(Segments.with_running_max, field_exprs)

    def stacked(self) -> DataFrame:
        """Unpivot to one row per series row and track, with the track's fields as columns."""
        df = self.segments.own_rows()
        if len(self.tracks) > 1:
            df = df.selectExpr(
                "*", f"explode(sequence(0, {len(self.tracks) - 1})) AS track"
            )
        return df.withColumns(self._fields_at(col("track"))).where("signal IS NOT NULL")

    def _fields_at(self, index: Column) -> dict[str, Column]:
        """Return the fields of the track at `index`, with null for any that it lacks."""
        fields = {}
        for field in dict.fromkeys(field for track in self.tracks for field in track):
            cases = {
                i: track[field] for i, track in enumerate(self.tracks) if field in track
            }
            is_shared = len({repr(track.get(field)) for track in self.tracks}) == 1
            fields[field] = cases[0] if is_shared else case_when(index, cases)
        return fields

    def _extended(
        self, add_columns: Callable, field_exprs: Mapping[str, TrackExpression]
    ) -> Panel:
        """Add a column per field and track, deduplicating identical expressions."""
        columns = {}
        names_by_expr = {}
        tracks = [dict(track) for track in self.tracks]
        for field, build_expr in field_exprs.items():
            for index, track in enumerate(self.tracks):
                expression = build_expr(track)
                name = names_by_expr.setdefault(
                    repr(expression), f"track_{index}_{field}"
                )
                columns[name], tracks[index][field] = expression, col(name)
        return Panel(add_columns(self.segments, columns), tracks)
