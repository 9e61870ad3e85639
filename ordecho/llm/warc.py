"""Write pages to WARC archives and read them back.

Archives are text tables of Spark: a record is a row, and the two line breaks
that end a record are the row separator.  A page whose payload another record
holds is written as a revisit of that record, without the payload.

Reading cuts the files where a version line (WARC/1.0 or 1.1) may start.  That may
also stand inside a payload, so each piece that has a header is only a
candidate: its length header says where its successor must start.  Records are
the candidates that the start of the file reaches from successor to successor,
found by pointer jumping.  Runs of candidates that follow each other are one
pointer, so an archive without such payloads needs a single step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

MARK = "WARC/1."
VERSION = f"{MARK}1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32: each 5 hexadecimal digits are 4 characters."""
    digest = F.sha1(data)
    groups = [F.conv(F.substring(digest, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1))
                      for group in groups for shift in (15, 10, 5, 0)))


def _id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    Of rows with equal payloads of ``least_bytes`` or more, that with the
    largest key holds the payload and the others revisit it.  Keys name
    records, so rows that repeat a key hold their payloads themselves and are
    not revisited; rows without a key are left out.  A null payload is an empty
    one.
    """
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    thin = stored(rows.where(F.octet_length("payload") >= least_bytes).select("key", F.unhex(F.sha2("payload", 256)).alias("same")),
                  "payload-digests")
    thin = thin.groupBy("key").agg(F.first("same").alias("same"), F.count("*").alias("n")).where("n = 1").drop("n")
    shared = stored(thin.groupBy("same").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1")
                    .select("same", "first"), "shared-payloads")
    revisits = stored(thin.join(shared, "same").where("key != first").select("key", "first"), "revisits")
    marked = rows.join(revisits, "key", "left")
    again = F.col("first").isNotNull()
    content = F.when(again, F.lit(b"")).otherwise(F.concat(F.lit(HTTP).cast("binary"), F.col("payload")))
    header = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _id(F.col("key")), F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: "), _id(F.col("first"))), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(content).cast("string"), F.lit(END))
    (marked.select(F.concat(header.cast("binary"), content).cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", compression).text(path))


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r]*)", 1), F.lit(""))


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, payload and declared length of every piece; no length if it has no header."""
    value, head = F.col("value"), F.substring_index("value", END, 1)
    data = value.cast("binary")
    start = F.octet_length(head) + 4
    size = F.when((F.instr(value, END) > 0) & value.rlike(r"\A[01]\r\n"), _field(head, "Content-Length").try_cast("bigint"))
    http = F.when(_field(head, "Content-Type").startswith("application/http") & (size > 0),
                  F.octet_length(F.substring_index(value, END, 2)) + 4).otherwise(start)
    payload = F.substring(data, (http + 1).cast("int"), F.greatest(start + size - http, F.lit(0)).cast("int"))
    return pieces.withColumns({
        "span": start + size + 4 + len(MARK), "type": _field(head, "WARC-Type"), "record_id": _field(head, "WARC-Record-ID"),
        "refers_to": _field(head, "WARC-Refers-To"), "declared_digest": F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", ""),
        "payload": payload, "payload_bytes": F.octet_length(payload).cast("bigint"), "payload_digest": base32_sha1(payload)})


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, run, offset) of the candidates that the start of their file leads to."""
    in_file = Window.partitionBy("file").orderBy("offset")
    follows = F.lag("successor").over(in_file) == F.col("offset")
    linked = stored(candidates.withColumns({"head": ~F.coalesce(follows, F.lit(False)),
                                            "jump": ~F.coalesce(F.lead("offset").over(in_file) == F.col("successor"), F.lit(False))}),
                    "record-candidates")
    targets = linked.where("jump").select("file", F.col("successor").alias("offset"), F.lit(True).alias("aimed_at")).distinct()
    runs = stored(linked.join(targets, ["file", "offset"], "left")
                  .withColumn("run", F.max(F.when(F.col("head") | F.col("aimed_at"), F.col("offset"))).over(in_file))
                  .select("file", "offset", "successor", "run"), "record-runs")
    pointers = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("next"))
    found = stored(runs.where("run = 0").select("file", "run").distinct(), "reached-runs")
    count = found.count()
    while True:
        pointers = stored(pointers, "run-pointers")
        more = found.join(pointers, ["file", "run"]).select("file", F.col("next").alias("run")).join(
            pointers.select("file", "run"), ["file", "run"], "left_semi")
        found = stored(found.unionByName(more).distinct(), "reached-runs")
        before, count = count, found.count()
        if count == before:
            return runs.join(found, ["file", "run"], "left_semi")
        onward = pointers.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        pointers = pointers.join(onward, ["file", "next"], "left").select("file", "run", F.coalesce("after", "next").alias("next"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: file, offset, type, record_id, refers_to, declared_digest, payload and its size and digest.

    The offset counts uncompressed bytes.  Bytes that no record covers, such
    as a damaged end, give no row.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    length = F.octet_length("value") + len(MARK)
    parsed = _parsed(pieces.withColumn("length", length))
    # Only files with a payload cut in pieces need their text once more.
    cut = stored(parsed.where("span is not null and span != length").select(F.col("file").alias("cut_file")).distinct(), "cut-files")
    parsed = (parsed.join(cut, F.col("file") == F.col("cut_file"), "left")
              .withColumn("value", F.when(F.col("cut_file").isNotNull(), F.col("value"))).drop("cut_file"))
    before = F.sum("length").over(Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1))
    placed = parsed.withColumn("offset", F.coalesce(before, F.lit(0)) - len(MARK)).withColumn("successor", F.col("offset") + F.col("span"))
    reached = stored(_reached(placed.where("offset >= 0 and span is not null").select("file", "offset", "successor"))
                     .select("file", "offset", "successor"), "records")
    fields = ["file", "offset", "type", "record_id", "refers_to", "declared_digest", "payload", "payload_bytes", "payload_digest"]
    if cut.isEmpty():
        return placed.join(reached.drop("successor"), ["file", "offset"], "left_semi").select(fields)
    whole = placed.where("span = length").join(reached.select("file", "offset"), ["file", "offset"], "left_semi").select(fields)
    # Every piece of a cut file belongs to the last record that started before it.
    in_file = Window.partitionBy("file").orderBy("offset")
    owned = (placed.where("value is not null and offset >= 0").select("file", "offset", "value", "length")
             .join(reached.withColumnRenamed("successor", "stop"), ["file", "offset"], "left")
             .withColumn("owner", F.max(F.when(F.col("stop").isNotNull(), F.col("offset"))).over(in_file))
             .withColumn("stop", F.max("stop").over(in_file)).where("owner is not null and offset < stop"))
    joined = (owned.groupBy("file", F.col("owner").alias("offset"))
              .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts")).where(F.size("parts") > 1)
              .select("file", "offset", F.array_join(F.transform("parts", lambda p: p.value), MARK).alias("value")))
    return whole.unionByName(_parsed(joined).select(fields))
