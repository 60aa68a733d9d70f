"""Unmanaged text files in a store's directory, which another program wrote and may append to.

The store never modifies these files. It copies their lines and checkpoints how many it has
ingested, so that later reads pick up only the lines past that offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.model import FILE_KEYS
from waypost.operators.keyed import lookup
from waypost.sources.editions import VERSION_PREFIX, OutputVersion, VersionedOutput
from waypost.sources.text_files import read_state_lines
from waypost.storage import ChangedInputError, StoragePath

_TAKEN = "_TAKEN"


class UnmanagedTextFiles:
    def __init__(self, output: VersionedOutput, suffix: str):
        self._editions = output
        self._spark = output.spark
        self._suffix = suffix

    def exist(self) -> bool:
        return bool(self._paths())

    def read(self) -> DataFrame:
        return read_state_lines(self._spark, self._paths(), self._suffix)

    def not_taken(self, lines_df: DataFrame) -> DataFrame:
        """Return the rows from `read` not yet ingested. Raises if ingested lines have changed."""
        checkpoint_names = set(
            StoragePath(self._spark, f"{self._editions.root}/{_TAKEN}").names()
        )
        checkpointed_versions = [
            version
            for version in self._editions.finished()
            if str(version.number) in checkpoint_names
        ]
        if not checkpointed_versions:
            return lines_df
        joined_df = lookup(
            lines_df,
            self._spark.read.parquet(self._note(checkpointed_versions[-1])),
            FILE_KEYS,
        )
        is_ingested = F.col("line_no") <= F.zeroifnull("taken")
        checksums_df = (
            joined_df.filter(is_ingested)
            .groupBy(*FILE_KEYS, "digest")
            .agg(_lines_checksum().alias("now"))
        )
        if mismatch := checksums_df.filter(F.col("now") != F.col("digest")).first():
            raise ChangedInputError(
                f"the text of {mismatch.state_code} in {self._editions.root} was rewritten after a "
                "job had taken it in; it may only be appended to, so use a new folder"
            )
        return joined_df.filter(~is_ingested).select(*lines_df.columns)

    def record_as_taken(self, lines_df: DataFrame, version: OutputVersion) -> None:
        """Checkpoint all rows from `read` as ingested, effective once ``version`` is committed."""
        aggregations = F.max("line_no").alias("taken"), _lines_checksum().alias(
            "digest"
        )
        lines_df.groupBy(*FILE_KEYS).agg(*aggregations).write.parquet(
            self._note(version)
        )

    def _note(self, version: OutputVersion) -> str:
        return f"{self._editions.root}/{_TAKEN}/{version.number}"

    def _paths(self) -> list[str]:
        root = self._editions.root
        names = StoragePath(self._spark, root).names()
        return [
            f"{root}/{name}"
            for name in names
            if not name.startswith((*"._", VERSION_PREFIX))
        ]


def _lines_checksum() -> Column:
    return F.bit_xor(F.xxhash64("line_no", "line"))
