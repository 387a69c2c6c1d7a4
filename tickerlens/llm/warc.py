"""Store pages as WARC archives with one gzip member per record and an offset index.

Spark writes the records as plain gzip files, one stream per file.  Such a
file can only be read from the start.  The normaliser inflates each file once,
writes every record again as a gzip member of its own, and notes offset and
length in an index file beside the archive, so that single records can be read.

Tasks write under a name of their own and rename at the end, so a task that
runs again replaces what it wrote before.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import work_path

END = "\r\n\r\n"
#: Payloads from this size on are stored once and referred to by their copies.
LEAST_SHARED_BYTES = 1000
PAGES_PER_FILE = 10_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CHUNK = 1 << 20


def _record_id(page_id: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat(F.lit("page "), page_id.cast("string")).cast("binary")),
                            "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def warc_records(pages: DataFrame) -> DataFrame:
    """One WARC record (header and block, without the closing blank lines) per page.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, that with the
    largest page_id is a response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                         F.sha1(payload.cast("binary")).alias("digest"))
    large = pages.where(F.col("size") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = large.join(first, "digest").where("page_id <> original").distinct()
    pages = pages.join(copies, ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), "size", F.lit(END))
    revisit = F.col("original").isNotNull()
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        F.lit(f"WARC-Date: {UNKNOWN_DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("original")),
                                 F.lit("\r\nPage-Refers-To: "), F.col("original").cast("string"))),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))))
    return pages.select(F.concat(header, F.lit(END), http, F.when(revisit, "").otherwise(F.col("payload"))).alias("value"))


def _inflate(content: bytes) -> Iterator[bytes]:
    """The uncompressed bytes of one or more gzip members, in chunks."""
    rest = content
    while rest:
        stream = zlib.decompressobj(31)
        while not stream.eof:
            data = stream.decompress(rest, CHUNK)
            rest = stream.unconsumed_tail
            if data:
                yield data
            elif not stream.eof and not rest:
                raise EOFError("the archive ends within a gzip stream")
        rest = stream.unused_data


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an uncompressed WARC stream: header fields and all bytes of each."""
    held, end = bytearray(), END.encode()
    chunks = iter(chunks)

    def fill(enough) -> bool:
        while not enough():
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while fill(lambda: end in held):
        top = held.index(end) + len(end)
        fields = _fields(bytes(held[:top]))
        size = top + int(fields["content-length"]) + len(end)
        if not fill(lambda: len(held) >= size):
            raise EOFError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]
    if held.strip():
        raise EOFError("the archive ends within a header")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite every ``*.gz`` archive in ``source`` with a gzip member per record.

    Each archive in ``target`` has an index beside it: a line of offset, length,
    record type, page id and record id per record, separated by tabs.  Returns
    the number of records.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                name = posixpath.join(folder, posixpath.basename(path).split(".")[0] + ".warc.gz")
                own, offset, lines = f"{name}.{uuid.uuid4().hex}", 0, []
                with store.open_output_stream(own, compression=None) as out:
                    for fields, record in split_records(_inflate(content.as_buffer().to_pybytes())):
                        member = _gzip(record)
                        out.write(member)
                        lines.append("\t".join((str(offset), str(len(member)), fields["warc-type"],
                                                fields.get("page-id", ""), fields["warc-record-id"])))
                        offset += len(member)
                with store.open_output_stream(f"{own}.index") as out:
                    out.write("".join(f"{x}\n" for x in lines).encode())
                store.move(own, name)
                store.move(f"{own}.index", f"{name}.index")
                yield pa.RecordBatch.from_arrays([pa.array([len(lines)], pa.int64())], names=["records"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
    return files.mapInArrow(rewrite, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record of normalised archives through their indexes.

    Returns page_id (as a string), payload_bytes and payload_digest of the full
    payload, record_type, refers_to and html (null for revisits).
    """
    index = (spark.read.option("pathGlobFilter", "*.index").option("sep", "\t").option("quote", "")
             .schema("offset long, length long, type string, page_id string, record_id string").csv(folder)
             .select(F.regexp_extract(F.input_file_name(), r"([^/]+)\.index$", 1).alias("archive"), "offset", "length"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, file = archive, store.open_input_file(posixpath.join(top, archive))
                data = zlib.decompress(file.read_at(length, offset), 31)
                header, _, block = data[:-len(END)].partition(END.encode())
                fields = _fields(header)
                http, _, payload = block.partition(END.encode())
                if fields["warc-type"] == "revisit":
                    size, digest, html = int(_fields(http)["content-length"]), fields["warc-payload-digest"][5:], None
                else:
                    size, digest, html = len(payload), hashlib.sha1(payload).hexdigest(), payload.decode()
                rows.append((fields.get("page-id"), size, digest, fields["warc-type"], fields.get("page-refers-to"), html))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("html", pa.string())])
    return index.mapInArrow(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to normalised archives under ``folder`` and read them back.

    ``pages`` has page_id, url and html; other columns are ignored.  A null
    html is an empty payload, a null url leaves out the target field.  Rows with
    a null page_id are stored too and read back with a null page_id.  No pages
    give no archives and no rows.
    """
    spark = pages.sparkSession
    (warc_records(pages).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(f"{folder}/streams"))
    if not normalise_archives(spark, f"{folder}/streams", f"{folder}/archives"):
        return spark.createDataFrame([], "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string")
    return read_archives(spark, f"{folder}/archives")


def stored_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every stored page and list the records read back from the archives."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    kind = pages.schema["page_id"].dataType
    records = archive_pages(pages, work_path(spark, "warc"))
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))
