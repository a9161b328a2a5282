"""URL filtering by a cascade of Bloom filters that is exact on the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.tables import read_corpus_table, stored
from matchlens.session import ship_package

JOB = "url_filter"
BITS_PER_KEY, PROBES = 10, 7
#: Keys that one level may encode: a filter of this size takes 125 MB on every executor.
MOST_KEYS = 100_000_000
MOST_LEVELS = 40

#: Verdicts by host and path prefix; the longest rule that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Hosts that are blocked with all their subdomains where no rule fits.  These are names of example
#: domains; a real list of any length is passed as a table.
BLOCKED_HOSTS = ["casino.example", "casino.example.com", "pills.example", "pills.example.net", "spam.example", "spam.example.org"]


ADDED = ["host", "path", "rule", "verdict"]


def probes(hashes: np.ndarray, level: int, words: int) -> np.ndarray:
    """Bit numbers of every key in a filter of ``words`` 64-bit words, one row per probe."""
    first = kernels.mix(hashes + np.uint64(level) * kernels.STEP)
    second = kernels.mix(first) | np.uint64(1)
    return (first + np.arange(PROBES, dtype=np.uint64)[:, None] * second) % np.uint64(words * 64)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters in levels: the first holds the listed keys, each next one the last one's false positives.

    A key of the universe that is missing from level n was a false positive
    of the levels before it, so the parity of n tells whether it is listed.
    """

    levels: list[np.ndarray]

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        answer = np.full(len(hashes), len(self.levels) % 2 == 1)
        left = np.arange(len(hashes))
        for level, bits in enumerate(self.levels):
            found = in_level(hashes[left], level, bits)
            answer[left[~found]] = level % 2 == 1
            left = left[found]
        return answer


def in_level(hashes: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = probes(hashes, level, len(bits))
    return ((bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def build_cascade(universe: DataFrame) -> Cascade:
    """A cascade that answers exactly for every key of ``universe`` (key: string, listed: boolean).

    Spark sets the bits of a level in all partitions and merges them by word;
    the driver only receives the finished filter, whose size follows the number
    of encoded keys.  Keys are compared by 64-bit hashes.  Nulls are left out;
    a key that is both listed and not is listed.
    """
    spark = universe.sparkSession
    ship_package(spark)
    keys = universe.where("key is not null").groupBy(F.xxhash64("key").alias("hash")).agg(F.max("listed").alias("listed"))
    keys = stored(keys, JOB)
    held, others, levels = keys.where("listed").select("hash"), keys.where("not listed").select("hash"), []
    while n := held.count():
        if n > MOST_KEYS or len(levels) == MOST_LEVELS:
            raise ValueError(f"level {len(levels)} has {n} keys; split the list and filter in turns")
        level, words = len(levels), -(-n * BITS_PER_KEY // 64)

        def bits_of(batches, level=level, words=words):
            for batch in batches:
                at = np.unique(probes(np.asarray(batch["hash"]).view(np.uint64), level, words))
                word, first = np.unique(at >> np.uint64(6), return_index=True)
                if len(word):
                    bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                    yield pa.record_batch({"word": word.view(np.int64), "bits": bits.view(np.int64)})

        merged = held.mapInArrow(bits_of, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        found = merged.toArrow()
        bits = np.zeros(words, np.uint64)
        bits[np.asarray(found["word"])] = np.asarray(found["bits"]).view(np.uint64)
        levels.append(bits)
        shared = spark.sparkContext.broadcast(bits)

        def passing(batches, level=level, shared=shared):
            for batch in batches:
                found = in_level(np.asarray(batch["hash"]).view(np.uint64), level, shared.value)
                yield batch.filter(pa.array(found))

        held, others = stored(others.mapInArrow(passing, "hash long"), JOB), held
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    part = lambda i: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_keys(lengths: list[int], most_labels: int) -> Column:
    """Keys under which a rule for this ``host`` and ``path`` may be listed, longest first.

    A key is the host or a domain above it of ``most_labels`` labels at most,
    as many as the longest listed host has, and a beginning of the path of one
    of ``lengths``.
    """
    # The last labels are cut off first: a host may have thousands.
    tail = F.substring_index("host", ".", -most_labels)
    labels = F.split(tail, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    keys = F.flatten(F.transform(domains, lambda d: F.array(*(F.concat(d, F.substring("path", 1, n)) for n in lengths))))
    by_length = F.sort_array(F.transform(F.array_distinct(keys), lambda k: F.struct(F.length(k), k.alias("key"))), asc=False)
    return F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(by_length["key"])


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, url_col: str = "url") -> DataFrame:
    """Judge every row's URL by rules, and by a list of blocked hosts where no rule fits.

    A rule is a host and the beginning of a path.  It fits the host and all its
    subdomains, and the longest one that fits wins.  ``blocked_hosts`` (host)
    may have any length.  The keys of all URLs form the universe of a Bloom
    filter cascade, which then tells without a join, and without error, which
    of a URL's keys are listed.

    Adds host, path, rule (null if none fits) and verdict, in the place of
    columns of these names.  A null URL, or one without ``://``, has no host and
    is allowed.
    """
    # The key without a path is the one that hosts are listed under.
    lengths = sorted({len(rule) - rule.index("/") for rule in rules} | {0})
    host, path = host_and_path(F.col(f"row.{url_col}"))
    rows = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    most_labels = blocked_hosts.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    most_labels = max(most_labels, *(rule.split("/")[0].count(".") + 1 for rule in rules))
    rows = rows.withColumn("keys", rule_keys(lengths, most_labels))
    listed = blocked_hosts.where("host != ''").select(F.col("host").alias("key"), F.lit(True).alias("listed"))
    seen = rows.select(F.explode("keys").alias("key")).distinct().select("key", F.lit(False).alias("listed"))
    ruled = pages.sparkSession.createDataFrame([(rule, True) for rule in rules], "key string, listed boolean")
    cascade = pages.sparkSession.sparkContext.broadcast(build_cascade(seen.union(listed).union(ruled)))

    @F.arrow_udf("array<boolean>")
    def is_listed(hashes: pa.Array) -> pa.Array:
        found = cascade.value.listed(np.asarray(hashes.flatten()).view(np.uint64))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(hashes.value_lengths())]), pa.int32()), pa.array(found))

    fits = F.filter("keys", lambda key, i: F.get("listed", i))
    known = F.filter("fits", lambda key: key.isin(*rules))
    verdict = F.lit(None)
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return (
        rows.withColumn("listed", is_listed(F.transform("keys", lambda key: F.xxhash64(key))))
        .withColumn("fits", fits)
        .withColumn("rule", F.get(known, F.lit(0)))
        .withColumn("verdict", F.coalesce(verdict, F.when(F.size("fits") > 0, "block").otherwise("allow")))
        .select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in ADDED], *ADDED)
    )


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rules and by the list of blocked hosts."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, RULES, spark.createDataFrame([(h,) for h in BLOCKED_HOSTS], "host string")).drop("url")
