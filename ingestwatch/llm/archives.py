"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a version block that names the fields of the header
line before each record; the last field declares how many bytes follow.  Each
record becomes a WARC record with an identifier, time, type and digest that
ARC doesn't have.  Of records with equal payloads one stays a full response
and the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from ingestwatch.session import checkpoint_root

#: Header fields by ARC version, for files whose version block doesn't name them.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}
#: Equal payloads of fewer bytes are stored in full every time.
LEAST_SHARED = 100
#: HTTP header that carries a record's key through both formats.
KEY_HEADER = "X-Record-Key"
RECORDS_PER_FILE = 4096
END = "\r\n\r\n"


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each record of an ARC file, compressed or not.

    A block that ends before its declared length is returned as far as it
    goes, with the field ``truncated``.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, names = 0, FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            break
        line = content[at:end].decode("utf-8", "replace").strip("\r")
        if not line:
            at = end + 1
            continue
        version_block = line.startswith("filedesc://")
        values = line.split(" ")
        own = FIELDS["1"] if version_block and len(values) == 5 else FIELDS["2"] if version_block else names
        if len(values) != len(own) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}: {line[:200]!r}")
        header, length = dict(zip(own, values)), int(values[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            header["truncated"] = "length"
        if version_block:
            lines = block.decode("utf-8", "replace").split("\n")
            named = lines[1].strip().split(" ") if len(lines) > 1 else []
            names = named if named[-1:] == ["Archive-length"] else FIELDS[lines[0].split(" ")[0]]
        else:
            yield at, header, block
        at = end + 1 + length


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head and payload of a record's block; without a status line all of it is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head, payload


def http_header(head: bytes, name: str) -> str | None:
    wanted = name.lower().encode() + b":"
    return next((line[len(wanted):].strip().decode("utf-8", "replace") for line in head.split(b"\r\n")
                 if line.lower().startswith(wanted)), None)


def warc_time(arc_date: str) -> str:
    """A 14-digit ARC date, or a shorter one filled up, as WARC writes times."""
    digits = arc_date + "19700101000000"[len(arc_date):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_archives(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content``, as Spark's binaryFile source reads them.

    The record identifier is derived from the file's path and the record's
    place, so a repeated run gives the same one.
    """
    schema = ("record_id string, key long, url string, ip string, date string, truncated boolean, head binary, "
              "payload binary, digest string")

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for at, fields, block in read_arc(content):
                    head, payload = http_parts(block)
                    key = http_header(head, KEY_HEADER)
                    rows.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>",
                                 int(key) if key else None, fields["URL"], fields["IP-address"],
                                 warc_time(fields["Archive-date"]), "truncated" in fields, head, payload,
                                 hashlib.sha256(payload).hexdigest()))
                names = [part.split()[0] for part in schema.split(", ")]
                yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})

    return archives.select("path", "content").mapInPandas(run, schema)


def mark_revisits(records: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add ``first_id`` and ``first_key``: the record that holds a shared payload in full.

    It is the one with the smallest key, then identifier; records without a
    key come last.  Both are null for payloads under ``least`` bytes.
    """
    order = F.struct(F.col("key").isNull().alias("keyless"), "key", "record_id")
    first = (records.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min(order).alias("first"))
             .select("digest", F.col("first.record_id").alias("first_id"), F.col("first.key").alias("first_key")))
    long_enough = F.when(F.octet_length("payload") >= least, F.col("digest"))
    return (records.withColumn("shared", long_enough)
            .join(first.withColumnRenamed("digest", "shared"), "shared", "left").drop("shared"))


def warc_record(row) -> bytes:
    """A WARC record without the two line ends after it."""
    revisit = isinstance(row.first_id, str) and row.first_id != row.record_id
    block = row.head + b"\r\n\r\n" if row.head else b""
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {row.record_id}",
             f"WARC-Date: {row.date}", f"WARC-Target-URI: {row.url}", f"WARC-IP-Address: {row.ip}",
             f"WARC-Payload-Digest: sha256:{row.digest}", f"Payload-Length: {len(row.payload)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {row.first_id}"]
        if row.first_key == row.first_key and row.first_key is not None:
            lines.append(f"Refers-To-Key: {int(row.first_key)}")
    else:
        block += row.payload
    if row.truncated:
        lines.append("WARC-Truncated: length")
    kind = "application/http; msgtype=response" if row.head else "application/octet-stream"
    lines += [f"Content-Type: {kind}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write marked records as gzipped WARC files of a bounded number of records.

    Spark's text writer puts the two line ends that close a record after each.
    """
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for at in range(0, len(batch), 512):
                yield pd.DataFrame({"record": [warc_record(row) for row in batch.iloc[at:at + 512].itertuples()]})

    (records.mapInPandas(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file, compressed or not.

    A compressed file is unpacked record by record, never as a whole.
    """
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file))
    while first := file.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(first)}")
        fields = {}
        while (line := file.readline()) != b"\r\n":
            if not line:
                raise ValueError("the last WARC record is cut short")
            name, value = line.decode("utf-8", "replace").removesuffix("\r\n").split(": ", 1)
            fields[name] = value
        yield fields, file.read(int(fields["Content-Length"]))
        file.read(len(END))


def read_warc_records(spark, path: str) -> DataFrame:
    """(key, record_type, payload_bytes, payload_digest, refers_to) of the WARC files in a folder.

    Size and digest of a response are those of the payload read; a revisit,
    which has none, declares them.
    """
    schema = "key long, record_type string, payload_bytes long, payload_digest string, refers_to long"

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in read_warc(content):
                    head, payload = http_parts(block)
                    key, revisit = http_header(head, KEY_HEADER), fields["WARC-Type"] == "revisit"
                    size = int(fields["Payload-Length"]) if revisit else len(payload)
                    digest = (fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
                              else hashlib.sha256(payload).hexdigest())
                    refers = fields.get("Refers-To-Key")
                    rows.append((int(key) if key else None, fields["WARC-Type"], size, digest,
                                 int(refers) if refers else None))
                names = [part.split()[0] for part in schema.split(", ")]
                yield pd.DataFrame(rows, columns=names).astype({"key": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInPandas(run, schema)


def convert_archives(archives: DataFrame, path: str | None = None) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to WARC files in ``path`` and read those back.

    Without a path they go to a fresh folder beside the checkpoints.  An empty
    table of archives gives an empty result.
    """
    spark = archives.sparkSession
    path = path or f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(mark_revisits(parse_archives(archives)), path)
    return read_warc_records(spark, path)
