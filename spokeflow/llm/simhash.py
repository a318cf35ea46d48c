"""Near-duplicate document detection using SimHash over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from spokeflow.llm.pivot_tables import find_near_duplicate_edges
from spokeflow.llm.workers import prepare_text_column
from spokeflow.operators.components import connected_components
from spokeflow.operators.joins import Lookup, attach
from spokeflow.operators.ranking import first_row_per_key
from spokeflow.session import stored

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the ``text`` column as a signed bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. Text shorter than
    ``shingle_words`` forms a single shingle. Null text or text without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
        )

    return fingerprints(prepare_text_column(spark).cast("binary"))


class NearDuplicates:
    """Groups ``documents`` into connected components of fingerprints within Hamming ``distance``.

    Texts are scanned once, and only ids and fingerprints are shuffled. Fingerprints are
    deduplicated before the search, so exact duplicates do not add to its cost.

    Texts without words form a regular group. Grouping depends only on the text, even for rows
    with duplicate or null ids. Other columns are ignored, regardless of their names.
    """

    def __init__(
        self, documents: DataFrame, shingle_words: int = 3, distance: int = 2
    ) -> None:
        self._documents = documents
        self._fingerprint = simhash(documents.sparkSession, shingle_words).alias(
            "fingerprint"
        )
        self._prints = stored(documents.select("doc_id", self._fingerprint))
        distinct_df = stored(
            self._prints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
            )
        )
        roots_df = connected_components(
            find_near_duplicate_edges(distinct_df, distance)
        ).toDF("fingerprint", "root")
        duplicates_df = stored(
            distinct_df.join(roots_df, "fingerprint", "left")
            .where("copies > 1 OR root IS NOT NULL")
            .select(
                "fingerprint",
                F.coalesce("root", "fingerprint").alias("root"),
                "first_id",
            )
        )
        component_ids_df = duplicates_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        groups_df = (
            Lookup(component_ids_df, ["root"], stored)
            .attach_to(duplicates_df)
            .drop("first_id")
        )
        self._groups = Lookup(groups_df, ["fingerprint"], stored)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (minimum group id) per row."""
        return self._with_group(self._prints).select(
            "doc_id", "fingerprint", "component_id"
        )

    def one_per_group(self) -> DataFrame:
        """Return the full row with the minimum id in each group, breaking ties by smallest text."""
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        # Wrap the id in a struct to make the join key null-safe.
        join_key = F.struct("doc_id").alias("key")
        duplicate_lookup = Lookup(
            self.components()
            .groupBy(join_key)
            .agg(F.bool_or(is_canonical).alias("leads"), F.count("*").alias("uses"))
            .where("uses > 1 OR NOT leads"),
            ["key"],
            stored,
        )
        keyed_df = self._documents.select(F.struct("*").alias("row"), join_key)
        deduplicated_df = duplicate_lookup.attach_to(keyed_df, "anti").select("row")
        ambiguous_ids_df = duplicate_lookup.rows.where("leads")
        if not ambiguous_ids_df.isEmpty():
            # A shared id does not identify the canonical row, so fingerprint those texts again.
            candidates_df = attach(keyed_df, ambiguous_ids_df, ["key"], "semi")
            candidates_df = candidates_df.select(
                "row", "row.doc_id", "row.text"
            ).select("*", self._fingerprint)
            candidates_df = self._with_group(candidates_df).where(is_canonical)
            canonical_df = first_row_per_key(
                candidates_df, ["root"], ["text", F.to_json("row")]
            )
            deduplicated_df = deduplicated_df.unionByName(canonical_df.select("row"))
        return deduplicated_df.select("row.*")

    def _with_group(self, df: DataFrame) -> DataFrame:
        return self._groups.attach_to(df).withColumns(
            {
                "root": F.coalesce("root", "fingerprint"),
                "component_id": F.coalesce("component_id", "doc_id"),
            }
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )
