"""Join helpers: size-checked broadcast and materialized lookup tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.session import run_dir
from fuelstar.sources.sinks import write_all, write_measured

# Largest lookup table (in rows) that is shipped to every executor. A survey
# dimension holds products, units, weeks, regions, states or municipalities,
# far below this; anything larger is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass
class Lookup:
    """A small table materialized once, with its row count known."""

    df: DataFrame
    n_rows: int

    def side(self, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """The table as a join side: broadcast when its size allows it."""
        return F.broadcast(self.df) if self.n_rows <= max_rows else self.df


def materialize(tables: dict[str, DataFrame], persist: bool = True) -> dict[str, Lookup]:
    """Count small tables, by default while storing each in a new folder.

    Stored tables outlive a lost executor, hold no executor memory and show
    the input as it was when they were built. ``persist=False`` only measures
    the tables, for lookups that are cheap to recompute when the join that
    broadcasts them runs.
    """
    if not tables:
        return {}
    if not persist:
        counts = reduce(DataFrame.unionAll, (df.agg(F.lit(name), F.count(F.lit(1)))
                                             for name, df in tables.items()))
        n_by_name = dict(map(tuple, counts.collect()))
        return {name: Lookup(df, n_by_name[name]) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    folder = run_dir(spark, "lookups")
    written = write_all([lambda n=name, df=df: write_measured(df, f"{folder}/{n}")
                         for name, df in tables.items()])
    return {name: Lookup(spark.read.schema(df.schema).parquet(f"{folder}/{name}"), seen["n_rows"])
            for (name, df), seen in zip(tables.items(), written)}
