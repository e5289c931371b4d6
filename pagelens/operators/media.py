"""Media file requests: per-file counts, request cubes and serving tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions.ranking import all_subsets, labelled_grouping_sets, top_n_tie_safe

HOUR_COLS = ["year", "month", "day", "hour"]
DAY_COLS = ["year", "month", "day"]

# Path of an upload: /media/<project>/[thumb|transcoded/]<h>/<hh>/<file>[/<derived file>]
MEDIA_PATH = r"^/media/[^/]+/(?:(thumb|transcoded)/)?(?:[^/]+/[^/]+/)?([^/]+)(?:/([^/]*))?$"

# File extensions of each media class.
MEDIA_CLASSES = {
    "image": ["jpg", "jpeg", "png", "gif", "svg", "tif", "tiff", "webp"],
    "audio": ["ogg", "oga", "mp3", "wav", "flac"],
    "video": ["webm", "ogv", "mp4"],
    "document": ["pdf", "djvu"],
}


def served_media(requests: DataFrame, host: str = "upload.media.example") -> Column:
    """Predicate of counted media requests: status 200, or 206 with a range from byte 0 (not only byte 0)."""
    rng = F.col("range")
    partial = (F.col("http_status") == "206") & rng.startswith("bytes=0-") & (rng != "bytes=0-0")
    return ((F.col("uri_host") == host) & F.col("uri_path").startswith("/media/")
            & ((F.col("http_status") == "200") | F.coalesce(partial, F.lit(False))))


def file_extension(name: Column) -> Column:
    return F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1))


def media_class(extension: Column) -> Column:
    """Image, audio, video, document or other."""
    found = F.lit("other")
    for name, extensions in reversed(list(MEDIA_CLASSES.items())):
        found = F.when(extension.isin(extensions), F.lit(name)).otherwise(found)
    return found


def parse_media_path(df: DataFrame) -> DataFrame:
    """Add base file name, kind (original, thumb, transcoded), width, height, type and class."""
    p = F.col("uri_path")
    kind = F.regexp_extract(p, MEDIA_PATH, 1)
    derived = F.regexp_extract(p, MEDIA_PATH, 3)
    base = F.try_url_decode(F.regexp_replace(F.regexp_extract(p, MEDIA_PATH, 2), r"\+", "%2B"))
    width = F.when(kind == "thumb", F.regexp_extract(derived, r"([0-9]+)px-", 1).try_cast("int"))
    height = F.when(kind == "transcoded", F.regexp_extract(derived, r"\.([0-9]+)p\.[^.]+$", 1).try_cast("int"))
    ext = file_extension(base)
    return (df.withColumn("base_name", base)
            .withColumn("_kind", F.when(kind == "", F.lit("original")).otherwise(kind))
            .withColumn("_width", width).withColumn("_height", height)
            .withColumn("file_type", ext).withColumn("media_classification", media_class(ext)))


def media_counts(requests: DataFrame) -> DataFrame:
    """Per media file and hour: bytes and request counts split by kind, size band and referrer class."""
    rows = parse_media_path(requests.filter(served_media(requests)))
    k, w, h, rc = F.col("_kind"), F.col("_width"), F.col("_height"), F.col("referer_class")

    def cnt(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    trans = k == "transcoded"
    return rows.groupBy(*HOUR_COLS, "base_name").agg(
        F.sum("response_size").alias("total_bytes"),
        F.count(F.lit(1)).alias("total"),
        cnt(k == "original").alias("original"),
        cnt(trans & h.isNull()).alias("transcoded_audio"),
        cnt((k == "thumb") & (w < 200)).alias("image_0_199"),
        cnt((k == "thumb") & w.between(200, 399)).alias("image_200_399"),
        cnt((k == "thumb") & w.between(400, 599)).alias("image_400_599"),
        cnt((k == "thumb") & w.between(600, 799)).alias("image_600_799"),
        cnt((k == "thumb") & w.between(800, 999)).alias("image_800_999"),
        cnt((k == "thumb") & (w >= 1000)).alias("image_1000"),
        cnt(trans & (h < 240)).alias("video_0_239"),
        cnt(trans & h.between(240, 479)).alias("video_240_479"),
        cnt(trans & (h >= 480)).alias("video_480"),
        cnt(rc == "internal").alias("referer_internal"),
        cnt(rc.startswith("external")).alias("referer_external"),
        cnt(rc.isNull() | ((rc != "internal") & ~rc.startswith("external"))).alias("referer_unknown"),
    )


COUNT_COLUMNS = ["total_bytes", "total", "original", "transcoded_audio", "image_0_199", "image_200_399",
                 "image_400_599", "image_600_799", "image_800_999", "image_1000", "video_0_239", "video_240_479",
                 "video_480", "referer_internal", "referer_external", "referer_unknown"]
ARCHIVE_COLUMNS = ["total_bytes", "total", "original", "image_0_199", "image_1000", "video_0_239", "video_480",
                   "referer_internal", "referer_external", "referer_unknown"]


def media_counts_daily(hourly: DataFrame) -> DataFrame:
    """Daily sums per file with six reserved '-' columns, in the archive layout."""
    agg = hourly.groupBy(*DAY_COLS, "base_name").agg(*[F.sum(c).alias(c) for c in ARCHIVE_COLUMNS])
    return agg.select(*DAY_COLS, "base_name", *ARCHIVE_COLUMNS,
                      *[F.lit("-").alias(f"reserved_{i}") for i in range(1, 7)])


def media_requests(requests: DataFrame) -> DataFrame:
    """Hourly media requests and bytes by file, class, type, transcoding, agent type and referrer."""
    rows = parse_media_path(requests.filter(served_media(requests)))
    transcoding = (F.when(F.col("_kind") == "thumb", F.concat(F.lit("image_"), F.col("_width").cast("string")))
                   .when(F.col("_kind") == "transcoded",
                         F.when(F.col("_height").isNotNull(), F.concat(F.lit("video_"), F.col("_height").cast("string")))
                         .otherwise(F.lit("audio")))
                   .otherwise(F.lit("original")))
    referer = F.when(F.col("referer_class") == "internal", F.lower(F.try_parse_url(F.col("referer"), F.lit("HOST")))) \
        .otherwise(F.col("referer_class"))
    return (rows.groupBy(*HOUR_COLS, "base_name", "media_classification", "file_type",
                         transcoding.alias("transcoding"), "agent_type", referer.alias("referer"))
            .agg(F.count(F.lit(1)).alias("request_count"), F.sum("response_size").alias("total_bytes")))


def media_per_file(media: DataFrame) -> DataFrame:
    """Daily spider and user requests per file and referrer, plus an all-referers row."""
    pre = media.groupBy(*DAY_COLS, "base_name", "referer").agg(
        F.sum(F.when(F.col("agent_type") == "spider", F.col("request_count")).otherwise(0)).alias("s"),
        F.sum(F.when(F.col("agent_type") == "user", F.col("request_count")).otherwise(0)).alias("u"))
    out = labelled_grouping_sets(pre, [*DAY_COLS, "base_name"], {"referer": "all-referers"}, [["referer"], []],
                                 [F.sum("s").alias("spider"), F.sum("u").alias("user")])
    return out.withColumn("granularity", F.lit("daily"))


def media_per_referer(media: DataFrame, period: list[str] | None = None) -> DataFrame:
    """Requests per period (days by default) for every subset of referrer, media class and agent type."""
    period = period or DAY_COLS
    pre = media.groupBy(*period, "referer", "media_classification", "agent_type").agg(
        F.sum("request_count").alias("r"))
    dims = {"referer": "all-referers", "media_classification": "all-media-types", "agent_type": "all-agents"}
    return labelled_grouping_sets(pre, period, dims, all_subsets(list(dims)), [F.sum("r").alias("requests")])


def media_top_files(media: DataFrame, n: int = 1000, agent_type: str | None = "user",
                    period: list[str] | None = None) -> DataFrame:
    """Top-n files by requests per period for each subset of referrer and media class (tie-safe cut)."""
    period = period or DAY_COLS
    rows = media if agent_type is None else media.filter(F.col("agent_type") == agent_type)
    pre = rows.groupBy(*period, "referer", "media_classification", "base_name").agg(
        F.sum("request_count").alias("r"))
    dims = {"referer": "all-referers", "media_classification": "all-media-types"}
    sums = labelled_grouping_sets(pre, [*period, "base_name"], dims, all_subsets(list(dims)),
                                  [F.sum("r").alias("requests")])
    ranked = top_n_tie_safe(sums, [*period, "referer", "media_classification"], "requests", n)
    return ranked.select(*period, "referer", "media_classification", "base_name", "requests", "rank")


def media_backfill(counts: DataFrame) -> DataFrame:
    """Rebuild per-file and per-referrer request rows from the wide hourly counts.

    The wide counts have no agent split and referrer classes only; the total
    and the three referrer columns become rows (unpivot), classes are derived
    from the file name, and the agent is 'all-agents'.
    """
    long = counts.select(*HOUR_COLS, "base_name", F.explode(F.array(
        F.struct(F.lit("internal").alias("referer"), F.col("referer_internal").alias("request_count")),
        F.struct(F.lit("external").alias("referer"), F.col("referer_external").alias("request_count")),
        F.struct(F.lit("unknown").alias("referer"), F.col("referer_unknown").alias("request_count")),
    )).alias("r")).select(*HOUR_COLS, "base_name", "r.referer", "r.request_count")
    return (long.filter(F.col("request_count") > 0)
            .withColumn("media_classification", media_class(file_extension(F.col("base_name")))).withColumn("agent_type", F.lit("all-agents")))


# Referrer names of the serving rows, and the columns of the wide counts that hold their requests.
COUNTED_REFERERS = {"all-referers": "total", "internal": "referer_internal", "external": "referer_external",
                    "unknown": "referer_unknown"}


def _by_referer(sums: DataFrame, keys: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(name).alias("referer"), F.col(column).alias("requests")) for name, column in COUNTED_REFERERS.items()])
    return sums.select(*keys, F.inline(rows))


def backfill_per_file(counts: DataFrame) -> DataFrame:
    """Daily per-file serving rows from the wide hourly counts; spiders' requests are part of ``user``."""
    keys = [*DAY_COLS, "base_name"]
    sums = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTED_REFERERS.values()])
    return _by_referer(sums, keys).select(*keys, "referer", F.lit(0).cast("bigint").alias("spider"), F.col("requests").alias("user"))


def backfill_per_referer(counts: DataFrame) -> DataFrame:
    """Daily requests per referrer and media class, and over all classes, from the wide hourly counts."""
    columns = list(COUNTED_REFERERS.values())
    classed = counts.withColumn("media_classification", media_class(file_extension(F.col("base_name"))))
    sums = classed.groupBy(*DAY_COLS, "media_classification").agg(*[F.sum(c).alias(c) for c in columns])
    every = labelled_grouping_sets(sums, DAY_COLS, {"media_classification": "all-media-types"}, [["media_classification"], []],
                                   [F.sum(c).alias(c) for c in columns])
    return _by_referer(every, [*DAY_COLS, "media_classification"]).select(
        *DAY_COLS, "referer", "media_classification", F.lit("all-agents").alias("agent_type"), "requests")
