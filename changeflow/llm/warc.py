"""Write pages as WARC archives, and read archives back even where they are damaged.

Every record is a gzip member of its own. The reader checks each one: the
member's checksum, the record's headers and length, and the payload's digest.
After a failed check it looks for the next place where a gzip member or a WARC
version line begins, also inside a member's content, goes on from there, and
reports the bytes in between as quarantined. A damaged member is read as far as
it can be decompressed.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import staged
from changeflow.plans.bounded import bounded_broadcast

LEAST_SHARED_BYTES = 100  # equal payloads from this size on are stored once
ARCHIVE_BYTES = 16 << 20  # payload in one archive, about
BATCH_BYTES = 8 << 20
ROW_BYTES = 500  # a record without its payload, about
FIRST_STEP_BYTES, STEP_BYTES = 1 << 12, 1 << 16
SUFFIX = ".warc.gz"
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/\d")
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ = ("archive string, position long, length long, problem string, record_type string, record_id string, "
        "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary")
NAMES = [part.split()[0] for part in READ.split(", ")]


def record(page_id, url: str | None, payload: bytes, digest: str, first_id) -> bytes:
    """One WARC record; a revisit of the record of ``first_id`` if that is another page."""
    revisit = first_id != page_id
    block = HTTP if revisit else HTTP + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{first_id}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Write one record per row to ``folder``, which every executor must reach.

    Null texts have an empty payload. Of equal payloads of at least 100 bytes
    the page with the smallest id is stored in full, the others as revisits of
    it. A null id is written as an empty one. Rows that repeat an id are written
    each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Which page comes first is settled on narrow rows, so the payloads are shuffled once, into archives.
    sizes = staged(rows.select("id", "digest", F.length("payload").cast("long").alias("size")), "digests")
    shared = bounded_broadcast(sizes.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                               .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    total = sizes.agg(F.sum("size")).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{path}/part-{TaskContext.get().partitionId():06d}"
        attempt, count = f"{name}-{uuid.uuid4().hex}.unfinished", 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    own = "" if row["id"] is None else row["id"]
                    first = own if row["first"] is None else row["first"]
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(packer.compress(record(own, row["url"], row["payload"], row["digest"], first)) + packer.flush())
                    count += 1
        store.move(attempt, name + SUFFIX)  # a repeated task replaces the file by the same records
        yield pa.RecordBatch.from_pydict({"records": pa.array([count], pa.int64())})

    (rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", "first")
     .repartition(max(1, -(-total // ARCHIVE_BYTES)), "id").mapInArrow(write, "records long").agg(F.sum("records")).collect())


def _record_at(data: bytes, position: int) -> tuple[dict, int]:
    """The record that begins at ``position`` and where it ends; raises ValueError if it fails a check."""
    version = VERSION_LINE.match(data, position)
    head_end = data.find(b"\r\n\r\n", position)
    if not version or head_end < 0:
        raise ValueError("no record header")
    lines = (line.partition(b":") for line in data[version.end():head_end].split(b"\r\n"))
    headers = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    begin, end = head_end + 4, head_end + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    http = headers.get("content-type", "").startswith("application/http")
    payload = data[begin:end].partition(b"\r\n\r\n")[2] if http else data[begin:end]
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind != "revisit" and len(digest) == 64 and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("wrong payload digest")
    return {"record_type": kind, "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"), "payload_digest": digest or None,
            "payload_bytes": len(payload), "payload": payload}, end + 4


def _inflated(data: bytes, position: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``position`` holds, where it ends, and why it could not be read to its end.

    The member is fed in steps: the decompressor copies whatever lies behind its end.
    """
    view, member, at, parts, step = memoryview(data), zlib.decompressobj(31), position, [], FIRST_STEP_BYTES
    problem = None
    while not member.eof and at < len(data) and step:
        before = member.copy()
        try:
            parts.append(member.decompress(view[at:at + step]))
            at = min(at + step, len(data))
            step = min(2 * step, STEP_BYTES) if problem is None else step
        except zlib.error as error:  # a failed call returns nothing, so the last bytes before the damage are read in ever smaller steps
            member, step, problem = before, step // 2, problem or str(error)
    if problem is None and not member.eof:
        problem = "unfinished gzip member"
    return b"".join(parts), len(data) if problem else at - len(member.unused_data), problem


def _end_of(data: bytes, position: int, size: int) -> int:
    """Where the compressed bytes end that the first ``size`` bytes of the member at ``position`` come from."""
    view, member, at = memoryview(data), zlib.decompressobj(31), position
    while size and at < len(data):
        size -= len(member.decompress(view[at:at + STEP_BYTES], size))
        at = min(at + STEP_BYTES, len(data)) - len(member.unconsumed_tail)
    return at


def _member_records(plain: bytes, proven: bool) -> Iterator[tuple[dict, int]]:
    """Sound records of a member and its gaps (``problem``), each with where it ends.

    With ``proven`` only records count whose payload agrees with its digest.
    """
    at, gap, problem = 0, None, ""
    while at < len(plain):
        try:
            one, end = _record_at(plain, at)
            if proven and (one["record_type"] == "revisit" or len(one["payload_digest"] or "") != 64):
                raise ValueError("no payload digest to prove it")
        except ValueError as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            following = VERSION_LINE.search(plain, at + 1)
            at = following.start() if following else len(plain)
            continue
        if gap is not None:
            yield {"problem": f"{problem} (bytes {gap} to {at} of the member's content)"}, at
            gap = None
        yield one, end
        at = end
    if gap is not None:
        yield {"problem": f"{problem} (bytes {gap} to {at} of the member's content)"}, at


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a row with ``problem`` for each gap between them.

    Records and gaps inside a gzip member have the position and length of the member,
    or of its readable part if it is damaged.
    """
    position, gap, problem = 0, None, ""
    while position < len(data):
        found, end, broken = [], position, None
        try:
            if data.startswith(b"\x1f\x8b", position):
                plain, end, broken = _inflated(data, position)
                found = list(_member_records(plain, proven=broken not in (None, "unfinished gzip member")))
                sound = max((stop for one, stop in found if "problem" not in one), default=0)
                if not sound:
                    raise ValueError(broken or (found[0][0]["problem"] if found else "empty gzip member"))
                if broken:  # another member may begin anywhere after the last sound record
                    found = [(one, stop) for one, stop in found if stop <= sound]
                    end = _end_of(data, position, sound - 1)  # the last byte could already meet the damage
            else:
                found.append(_record_at(data, position))
                end = found[0][1]
        except ValueError as error:
            gap, problem = (position, str(error)) if gap is None else (gap, problem)
            following = BEGINNING.search(data, position + 1)
            position = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"position": gap, "length": position - gap, "problem": problem}
            gap = None
        for one, _ in found:
            yield {"position": position, "length": end - position, **one}
        position = end
        if broken:
            gap, problem = end, broken
            following = BEGINNING.search(data, end)
            position = following.start() if following else len(data)
    if gap is not None:
        yield {"position": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, folder: str, pattern: str = "*" + SUFFIX, payloads: bool = True) -> DataFrame:
    """Records of all archives in ``folder``, compressed or not, and quarantined gaps (``problem`` is not null).

    Without ``payloads`` that column is null, and only what describes the records leaves the reader.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("position", "length", "payload_bytes") else pa.binary() if n == "payload" else pa.string()) for n in NAMES])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py() or b""):
                    rows.append({"archive": path} | row | ({} if payloads else {"payload": None}))
                    size += ROW_BYTES + len(rows[-1].get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInArrow(read, READ)


def stored_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of archives by :func:`write_archives`.

    Size and digest of a revisit are those of the full payload that it refers to.
    """
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) AS long)")
    sound = staged(records.where("problem is null").select(
        page("record_id").alias("page_id"), page("refers_to").alias("refers_to"), "record_type", "payload_digest",
        F.col("payload_bytes").alias("size")), "records")
    revisits, full = sound.where("record_type = 'revisit'"), sound.where("record_type = 'response'")
    sizes = full.groupBy("payload_digest").agg(F.max("size").alias("full_size"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (full.withColumnRenamed("size", "payload_bytes").select(*columns).unionByName(
        revisits.join(sizes, "payload_digest", "left").withColumnRenamed("full_size", "payload_bytes").select(*columns)))
