"""A content-addressed web archive: each payload stored once, every record kept exactly.

An archive folder holds two tables.  ``payloads`` has each distinct payload once
under its SHA-256 digest.  ``records`` has the exact WARC header block of every
record and the digest of its payload.  Reading verifies every stored payload
against its digest and joins the two tables back into complete records, so a
page fetched a million times costs a million headers and one payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.exact_dedup import may_repeat
from martwright.llm.frames import join_groups, stored, table
from martwright.session import new_work_dir

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DATE = "2024-01-01T00:00:00Z"

# the archive's view of every page: digest of its payload and the record that holds it
PAGE_RECORDS_SQL = """
WITH sized AS (SELECT page_id, coalesce(html, '') AS html FROM pages)
SELECT page_id, octet_length(encode(html)) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id = min(page_id) OVER same THEN NULL ELSE min(page_id) OVER same END AS refers_to
FROM sized WINDOW same AS (PARTITION BY html)
"""


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, 32 characters without padding, as WARC digests are written."""

    def letters(bits: Column) -> Column:
        return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1))
                          for s in (15, 10, 5, 0)])

    def encode(digest: Column) -> Column:
        # five hexadecimal digits are four letters
        groups = F.array(*[F.conv(F.substring(digest, at, 5), 16, 10).cast("int") for at in range(1, 41, 5)])
        return F.array_join(F.transform(groups, letters), "")

    # as an array element the digest is computed once, however often the expression below uses it
    return F.transform(F.array(F.sha1(data)), encode)[0]


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _page_of(headers: Column, name: str) -> Column:
    found = F.regexp_extract(headers, rf"\r\n{name}: <urn:page:(-?\d+)>\r\n", 1)
    return F.when(found != "", found).cast("long")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to the archive folder ``path``, which must not exist yet.

    Of records with equal payloads of at least ``min_revisit_bytes`` the one
    with the smallest id is a response and the others revisit it; smaller
    payloads are all responses.  A NULL payload is empty, a NULL URL too, line
    breaks in a URL are percent-encoded.  Rows repeating id and payload are
    records of the same kind.  Other columns are ignored.
    """
    text = F.coalesce(F.col(payload_col), F.lit(""))
    payload = F.encode(text, "UTF-8")
    url = F.replace(F.replace(F.coalesce(F.col(url_col), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    facts = stored(pages.select(
        F.col(id_col).cast("long").alias("page_id"), url.alias("url"), F.octet_length(payload).alias("size"),
        base32_sha1(payload).alias("sha1"), F.sha2(payload, 256).alias("digest")), "records")
    groups = stored(facts.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1"), "repeated-payloads")
    alone = facts.join(groups, "digest", "left_anti").withColumn("first", F.lit(None).cast("long"))
    known = alone.unionByName(join_groups(facts, groups, "digest", "members").drop("members"))
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_urn(F.col("page_id"))), _line("WARC-Date", _DATE),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, _line("WARC-Refers-To", _page_urn(F.col("first")))).otherwise(""),
        _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    known.select(headers.alias("headers"), "digest").write.parquet(f"{path}/records")

    # payloads that surely occur once are written where they are read; only possible copies are shuffled
    marked = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"),
                          may_repeat(pages, text).alias("suspect"))
    once = marked.where("suspect").groupBy("digest").agg(F.any_value("payload").alias("payload"))
    marked.where(~F.col("suspect")).drop("suspect").unionByName(once).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ids, kind and URL from its headers, its payload, and the whole ``record`` in bytes.

    A stored payload that no longer has its digest fails the job.  The record of
    a revisit has the payload it refers to.
    """
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", verified.alias("payload")).select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = F.col("headers")
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select(
        _page_of(headers, "WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        F.regexp_extract(headers, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        _page_of(headers, "WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(headers, r"\r\nWARC-Target-URI: ([^\r]*)\r\n", 1).alias("url"), "payload",
        F.concat(F.encode(headers, "UTF-8"), F.col("payload"), F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and list the records read back from it."""
    path = new_work_dir(spark, "web-archive")
    write_archive(table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
