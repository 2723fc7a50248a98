"""A content-addressed archive of web captures that can be turned back into WARC records.

``payloads`` holds every distinct payload once, under its SHA-256. ``records`` holds the
exact header block of every capture and the digest of its payload. Of captures with equal
payloads, the one with the largest id is the response that carries the bytes; the others
are revisits that refer to it. Reading joins both tables and checks each payload's digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base32, as WARC headers write it."""
    digest = F.sha1(data)
    # Five hex digits are 20 bits, so four digits to base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), DIGITS, BASE32)


def _line(name: str, value: Column) -> Column:
    """A header line; line breaks in the value are percent-encoded, so that it stays one line."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(name + ": "), clean, F.lit("\r\n"))


def _header(captured_at: str) -> Column:
    """WARC and HTTP header blocks of a record; the payload follows at once."""
    revisit = F.col("record_type") == "revisit"
    name = lambda record_id: F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", name(F.coalesce(F.col("record_id").cast("string"), F.lit("none")))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.coalesce(F.col("target_uri"), F.lit("about:blank"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            revisit, F.concat(_line("WARC-Refers-To", name(F.col("refers_to"))), _line("WARC-Profile", F.lit(REVISIT_PROFILE)))
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_archive(captures: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``captures`` (record_id, target_uri, payload binary) below ``path``, which must be new.

    A null payload counts as empty. Rows that share both id and payload are all responses;
    a null id never is one while its payload has a capture with an id.
    """
    spark = captures.sparkSession
    rows = captures.select("record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    # One row for each payload leaves a task, however many captures share it.
    (
        rows.withColumns({"digest": F.sha2("payload", 256), "check": F.xxhash64("payload")})
        .groupBy("digest")
        .agg(
            F.max("record_id").alias("response_id"),
            F.first("payload").alias("payload"),
            F.min("check").alias("low"),
            F.max("check").alias("high"),
        )
        .select(
            "digest",
            "response_id",
            F.when(F.col("low") == F.col("high"), F.col("payload"))
            .otherwise(F.raise_error(F.lit("different payloads share one SHA-256")))
            .alias("payload"),
        )
        .write.parquet(f"{path}/payloads")
    )
    responses = spark.read.parquet(f"{path}/payloads").select("digest", "response_id")
    response = F.col("record_id").eqNullSafe(F.col("response_id"))
    (
        rows.select(
            "record_id",
            "target_uri",
            F.sha2("payload", 256).alias("digest"),
            sha1_base32(F.col("payload")).alias("sha1"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
        )
        .join(responses, "digest")
        .withColumns(
            {
                "record_type": F.when(response, "response").otherwise("revisit"),
                "refers_to": F.when(~response, F.col("response_id")),
            }
        )
        .select("record_id", "record_type", "refers_to", "digest", _header(captured_at).alias("header"))
        .write.parquet(f"{path}/records")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: record_id, record_type, refers_to, digest, header, and payload (null for revisits).

    Only responses meet the payloads, so each payload is read once. A payload that doesn't
    match its digest stops the job.
    """
    records = spark.read.parquet(f"{path}/records")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
        .alias("payload"),
    )
    full = records.filter("record_type = 'response'").join(payloads, "digest")
    return full.unionByName(records.filter("record_type = 'revisit'"), allowMissingColumns=True)


def header_value(name: str) -> Column:
    """The value of a WARC header line; null if the record has none."""
    # Values hold no line breaks, so a name that follows one always begins a line.
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def payload_facts(archive: DataFrame) -> DataFrame:
    """Each record as its own header tells it, with ``payload_bytes`` and ``payload_digest`` of the full payload.

    Record type, reference and digest are read from the headers. The digest must be that of the
    archived bytes; revisits take the size from the response that they refer to. A header that
    disagrees with its payload or with the archive's columns stops the job.
    """
    kind, named = header_value("WARC-Type"), F.substring_index(header_value("WARC-Payload-Digest"), "sha1:", -1)
    target = F.regexp_extract(header_value("WARC-Refers-To"), "^<urn:record:(.*)>$", 1)
    damaged = F.raise_error(F.concat(F.lit("damaged header of record "), F.coalesce(F.col("record_id").cast("string"), F.lit("none"))))
    stored = archive.filter("record_type = 'response'").select(
        "record_id",
        F.when(kind == "response", kind).otherwise(damaged).alias("record_type"),
        F.lit(None).cast(archive.schema["refers_to"].dataType).alias("refers_to"),
        "header",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(named == sha1_base32(F.col("payload")), named).otherwise(damaged).alias("payload_digest"),
    )
    revisits = archive.filter("record_type = 'revisit'").select(
        "record_id",
        F.when((kind == "revisit") & (target == F.col("refers_to").cast("string")), kind).otherwise(damaged).alias("record_type"),
        target.cast(archive.schema["refers_to"].dataType).alias("refers_to"),
        "header",
        F.coalesce(named, damaged).alias("payload_digest"),
    )
    known = stored.select(F.col("record_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    found = revisits.join(known, ["refers_to", "payload_digest"], "left")
    return stored.unionByName(found.withColumn("payload_bytes", F.coalesce("payload_bytes", damaged.cast("long"))))


def write_warc_files(archive: DataFrame, path: str) -> None:
    """Writes the records as uncompressed WARC files, one for each partition."""
    record = F.concat(F.encode("header", "UTF-8"), F.coalesce("payload", F.lit(b"")))
    archive.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
