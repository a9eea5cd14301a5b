"""Web archives: writing pages as WARC records, and a merged index of captures.

Records are written and read by Spark's text format, with the archive's own
head line as separator, so any store that Spark reaches can hold them. Every
reader task sorts the index entries of its records: one run. Ranges of URL keys
then merge the runs that reach them into capture histories in global order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.tables import even
from txlens.session import fresh_dir

END = "\r\n\r\n"
INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long")
ORDER = ["url_key", "captured_at", "page_id"]


def base32_sha1(value: Column) -> Column:
    """Bare upper-case base32 SHA-1: five hex digits make four base32 digits."""
    digits = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then the rest, so that a site's pages are neighbours."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:www\d*\.)?([^/?#]*)([\s\S]*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2)), F.lit(""))


def write_archive(pages: DataFrame, path: str, archive: str, captured_at: str,
                  least: int = 0) -> None:
    """Write a record per page below ``path``, in gzip files of the archive ``archive``.

    Of equal payloads of at least ``least`` bytes the one with the smallest page id
    is a response, repeated rows of it too; the others are revisits that refer to it.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    size = F.octet_length("html")
    first = (pages.filter(size >= least).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                  .filter("first < last").select("digest", "first"))
    pages = pages.join(even(first), "digest", "left")
    again = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def identifier(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))

    safe = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(separator(archive)), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", identifier("page_id")), field("WARC-Date", F.lit(captured_at)),
        F.coalesce(field("WARC-Target-URI", safe), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(field("WARC-Refers-To", identifier("first")), field(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("X-Payload-Length", size))).otherwise(""),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(again, 0).otherwise(size)),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("html")))
    pages.select(record.alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(path)


def separator(archive: str) -> str:
    """First two lines of each record; the archive's id occurs in no page."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Index entries of all records; responses are measured and hashed from their payload."""
    records = spark.read.option("lineSep", separator(archive)).text(path).filter("value != ''")
    head = F.substring_index("value", END, 1)
    body = F.col("value").cast("binary")
    skip = F.octet_length("head") + len(END)
    records = records.withColumn("head", head).withColumn(
        "payload", body.substr(skip + 1, F.octet_length("value") - skip - len(END)))

    def get(name: str, value: str) -> Column:
        return F.regexp_extract("head", rf"(?m)^{name}: {value}\r?$", 1)

    kind = get("WARC-Type", "(.*?)")
    revisit = kind == "revisit"
    return records.select(
        url_key(F.nullif(get("WARC-Target-URI", "(.*?)"), F.lit(""))).alias("url_key"),
        get("WARC-Date", "(.*?)").alias("captured_at"),
        get("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.when(revisit, F.expr("try_cast(regexp_extract(head, 'X-Payload-Length: ([0-9]+)', 1) as long)"))
         .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, get("WARC-Payload-Digest", "sha1:(.*?)"))
         .otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        kind.alias("record_type"),
        F.when(revisit, F.expr("try_cast(regexp_extract(head, 'WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1)"
                               " as long)")).alias("refers_to"))


class LoserTree:
    """Merges sorted runs of tuples: each inner node keeps the loser of its last match."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self._runs = [iter(r) for r in runs]
        self._heads = [next(r, None) for r in self._runs]
        self._losers = [0] * max(1, len(runs))
        self._losers[0] = self._play(1) if runs else 0

    def _beats(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _play(self, node: int) -> int:
        if node >= len(self._runs):
            return node - len(self._runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        winner, loser = (left, right) if self._beats(left, right) else (right, left)
        self._losers[node] = loser
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self._heads and (head := self._heads[winner := self._losers[0]]) is not None:
            yield head
            self._heads[winner] = next(self._runs[winner], None)
            node = (winner + len(self._runs)) // 2
            while node:
                if self._beats(self._losers[node], winner):
                    winner, self._losers[node] = self._losers[node], winner
                node //= 2
            self._losers[0] = winner


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the runs of one range; its rows arrive run by run, each in order."""
    frame = pd.concat(list(frames) or [pd.DataFrame(columns=["run"])])
    if len(frame):
        frame = frame.reset_index(drop=True)
        runs = [zip(*(part[c] for c in ORDER), part.index) for _, part in frame.groupby("run")]
        yield frame.loc[[x[-1] for x in LoserTree(runs)]].drop(columns=["run", "at"])


def merged_index(entries: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Entries in global order of URL key, time and page, with their ``position``.

    Ranges hold about ``range_rows`` entries. The page id belongs to the order, so a
    URL with very many captures spreads over several ranges.
    """
    runs = (entries.sortWithinPartitions(*ORDER).withColumn("run", F.spark_partition_id())
                   .withColumn("at", F.monotonically_increasing_id()))
    ranges = max(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 -(-entries.count() // range_rows))
    return (runs.repartitionByRange(ranges, *ORDER).sortWithinPartitions("run", "at")
                .mapInPandas(_merge, INDEX)
                .withColumn("position", F.monotonically_increasing_id()))


def capture_histories(pages: DataFrame, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` in the shared folder, read the archive back and merge its index.

    One row per page: payload size and digest, record type and the page a revisit
    refers to, in order of ``position``. A null html is an empty payload; a null url
    has the empty key, which comes first. An empty table gives no rows.
    """
    spark, archive = pages.sparkSession, str(uuid.uuid4())
    path = fresh_dir(spark, "archive")
    write_archive(pages, path, archive, captured_at)
    return merged_index(read_archive(spark, path, archive))
