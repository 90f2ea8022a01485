"""A content-addressed web archive that deduplicates payloads by SHA-256 digest.

    heads      one row per record: the raw bytes before the payload, the digest and any other columns
    payloads   one row per distinct payload: the digest and the bytes

Joining the two tables reconstructs every record byte for byte. Each load commits both tables
atomically, so an interrupted load leaves the archive unchanged.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.corpus import lean_writes
from rulefold.llm.crowds import join_skewed
from rulefold.llm.warc import DIGEST_LABEL, get_header_field
from rulefold.operators.relational import never_broadcast
from rulefold.sinks.target import Table, Target

_EMPTY_DIGEST = hashlib.sha256().hexdigest()


class ContentArchive:
    """A content-addressed archive stored at ``path``, or in a scratch directory by default."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.target = Target(spark, path)

    def add(self, records: DataFrame) -> None:
        """Append rows of ``head`` and ``payload``, skipping payloads that are already stored.

        Digests are computed from the payload bytes; a digest declared in a header is only used to
        resolve revisit records. All rows are kept, including duplicates, and null payloads are
        treated as empty. Other columns are stored with the head, except ``digest`` and ``elided``.
        """
        records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
        digest_header = F.lower(get_header_field("WARC-Payload-Digest"))
        declared_digest = F.regexp_extract(
            digest_header, f"^{DIGEST_LABEL}([0-9a-f]{{64}})$", 1
        )
        is_elided = get_header_field("WARC-Type").eqNullSafe("revisit") & (
            F.length("payload") == 0
        )
        computed_digest = F.sha2("payload", 256)
        heads = records.withColumn("elided", is_elided).withColumn(
            "digest",
            F.when(F.col("elided"), declared_digest).otherwise(computed_digest),
        )
        non_empty_records = records.where(F.length("payload") > 0)
        payloads = non_empty_records.select(computed_digest.alias("digest"), "payload")
        existing_digests = self.target.read("payloads", like=payloads).select("digest")
        new_payloads = payloads.dropDuplicates(["digest"]).join(
            existing_digests, "digest", "left_anti"
        )
        with lean_writes(records.sparkSession):
            self.target.commit(
                {"heads": Table(heads.drop("payload")), "payloads": Table(new_payloads)}
            )

    def records(self) -> DataFrame:
        """Return all records as they were added, each with its resolved ``full_payload``.

        ``full_payload`` is null for a revisit whose payload is not stored under a SHA-256 digest.
        Every payload is verified against its digest; a corrupt or missing one raises an error.
        Records that share a heavily skewed digest are reconstructed across multiple tasks.
        """
        heads = self.target.read("heads").drop("full_payload")
        payloads = never_broadcast(self.target.read("payloads"))
        joined = join_skewed(heads, payloads, heads.groupBy("digest").count(), "left")
        error_message = F.concat(
            F.lit("the archive's payload is damaged or missing: "), "digest"
        )
        verified_payload = (
            F.when(F.col("digest") == _EMPTY_DIGEST, F.lit(b""))
            .when(F.col("digest") == F.sha2("payload", 256), F.col("payload"))
            .when(
                F.col("payload").isNotNull() | ~F.col("elided"),
                F.raise_error(error_message),
            )
        )
        original_payload = F.when(F.col("elided"), F.lit(b"")).otherwise(
            F.col("full_payload")
        )
        restored = joined.withColumn("full_payload", verified_payload).withColumn(
            "payload", original_payload
        )
        return restored.drop("digest", "elided")
