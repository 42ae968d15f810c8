"""Saved rounds for iterative jobs.

Each finished round is written as Parquet under ``<path>/round=<k>``; the
writer's ``_SUCCESS`` file marks it complete. Reading a round back gives a
plan with no lineage, so the plan does not grow with the number of rounds,
and a stopped job resumes from its last finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import list_children, path_exists


class RoundStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _dir(self, k: int) -> str:
        return f"{self.path}/round={k:05d}"

    def finished(self) -> list[int]:
        done = []
        for name in list_children(self.spark, self.path):
            if name.startswith("round=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def last(self) -> int | None:
        done = self.finished()
        return done[-1] if done else None

    def load(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self._dir(k))

    def save(self, k: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._dir(k))
        return self.load(k)
