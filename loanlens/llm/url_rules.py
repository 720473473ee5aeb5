"""Allow and block rules for web addresses, matched by one sorted sweep."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import LOWER, UPPER, map_batches, read

# (verdict, host, path): a rule covers the host with all subdomains, and paths that start with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Addresses that no rule covers.
DEFAULT_VERDICT = "allow"
# Sampled addresses per slot, to cut the sorted order into even slots.
SAMPLE_PER_SLOT = 50


def split_url(urls: DataFrame, url_col: str) -> DataFrame:
    """``urls`` with columns host and path; both are empty for a null address or one without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER),
                             "path": F.regexp_extract(url, pattern, 2)})


def host_key(host):
    """Host labels in reverse, each closed by a dot: subdomains then share the prefix of their parent."""
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: page_id, host, path, rule (text or null), verdict.

    ``rules`` has columns verdict, host, path.  Of the rules that cover an
    address the longest text wins; between equals the longer host, then block.
    With host labels reversed, a rule covers one interval of the sorted keys,
    and intervals nest or are disjoint.  Addresses and rules are range-joined:
    slots of about equal size are cut from a sample of addresses (by key, path
    and a hash of the row, so that one very common address fills several
    slots), each rule goes to the slots that its interval touches, and a sweep
    over each sorted slot keeps a stack of the host rules still open.
    """
    spark = pages.sparkSession
    urls = split_url(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), "url").select(
        "page_id", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("page_id", "url").alias("tie"))
    slots = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, slots * SAMPLE_PER_SLOT / max(1, pages.count()))
    sample = sorted(tuple(r) for r in urls.select("key", "path", "tie").sample(share, 3).collect())
    cuts = sample[SAMPLE_PER_SLOT::SAMPLE_PER_SLOT]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(n).to_pylist() for n in ("key", "path", "tie")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([bisect_right(cuts, k) for k in keys], pa.int32()), *batch.columns], ["slot", *batch.schema.names])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r | {"slot": slot} for r in batch.to_pylist()
                    for slot in range(bisect_right(cuts, (r["key"],)), bisect_right(cuts, (r["key"] + "\U0010ffff",)) + 1)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("slot", pa.int32()), *batch.schema]))

    id_type = urls.schema["page_id"].dataType.simpleString()
    fields = "key string, path string, host string"
    placed = map_batches(urls.select("key", "path", "host", "page_id", "tie"), place,
                         f"slot int, {fields}, page_id {id_type}, tie long")
    host = F.translate(F.col("host"), UPPER, LOWER)
    spread_rules = map_batches(
        rules.where("host is not null and path is not null and verdict is not null")
        .select(host_key(host).alias("key"), "path", host.alias("host"), "verdict").distinct(),
        spread, f"slot int, {fields}, verdict string")
    swept = (placed.drop("tie").withColumn("verdict", F.lit(None).cast("string")).withColumn("is_url", F.lit(1))
             .unionByName(spread_rules.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
             .repartitionByRange(slots, "slot").sortWithinPartitions("slot", "key", "is_url"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, open_hosts = None, []
        for batch in batches:
            rules_hit, verdicts, kept = [], [], []
            for i, row in enumerate(zip(*(batch.column(n).to_pylist() for n in
                                          ("slot", "key", "path", "host", "verdict", "is_url")))):
                if row[0] != slot:
                    slot, open_hosts = row[0], []
                while open_hosts and not row[1].startswith(open_hosts[-1][0]):
                    open_hosts.pop()
                if row[5]:
                    best = max(chain.from_iterable(_covering(paths, row[2]) for _, paths in open_hosts), default=None)
                    kept.append(i)
                    rules_hit.append(best and best[3])
                    verdicts.append(("allow", "block")[best[2]] if best else default)
                else:
                    if not open_hosts or open_hosts[-1][0] != row[1]:
                        open_hosts.append((row[1], {}))
                    text, block = row[3] + row[2], row[4] == "block"
                    rule = (len(text), len(row[3]), block, text)
                    open_hosts[-1][1][row[2]] = max(rule, open_hosts[-1][1].get(row[2], rule))
            urls = batch.take(pa.array(kept, pa.int64())).select(["page_id", "host", "path"])
            yield pa.RecordBatch.from_arrays([*urls.columns, pa.array(rules_hit, pa.string()), pa.array(verdicts, pa.string())],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return map_batches(swept, sweep, f"page_id {id_type}, host string, path string, rule string, verdict string")


def _covering(paths: dict[str, tuple], path: str) -> Iterable[tuple]:
    """The rules of one host whose path begins the given one, looked up by length if they are many."""
    if len(paths) <= 8:
        return (rule for start, rule in paths.items() if path.startswith(start))
    return (paths[path[:n]] for n in range(len(path) + 1) if path[:n] in paths)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read(spark, data_dir, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
