"""Loaders of XML page dumps and JSON entity dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = T.StructType([T.StructField("_VALUE", T.StringType()), T.StructField("_deleted", T.StringType()),
                      T.StructField("_bytes", T.LongType())])
_CONTRIBUTOR = T.StructType([T.StructField("username", T.StringType()), T.StructField("id", T.LongType()),
                             T.StructField("ip", T.StringType()), T.StructField("_deleted", T.StringType())])
_REVISION = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("parentid", T.LongType()),
    T.StructField("timestamp", T.StringType()), T.StructField("contributor", _CONTRIBUTOR),
    T.StructField("minor", T.StringType()), T.StructField("comment", _TEXT), T.StructField("model", T.StringType()),
    T.StructField("format", T.StringType()), T.StructField("text", _TEXT), T.StructField("sha1", T.StringType()),
])
PAGE_DUMP_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("ns", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", T.ArrayType(_REVISION)),
])


def load_revision_dump(spark: SparkSession, path: str, wiki_db: str | None = None) -> DataFrame:
    """Parse XML page dumps (one ``<page>`` per row tag) into one row per revision.

    Works for full-history and current-only dumps. Hidden parts (a
    ``deleted`` attribute) become flags with NULL content; an empty hash
    element is an unknown (NULL) hash.
    """
    pages = (spark.read.format("xml").option("rowTag", "page").option("attributePrefix", "_")
             .option("valueTag", "_VALUE").schema(PAGE_DUMP_SCHEMA).load(path))
    revs = pages.select(F.col("id").alias("page_id"), F.col("title").alias("page_title"),
                        F.col("ns").alias("page_namespace"), F.col("redirect._title").alias("page_redirect_title"),
                        F.explode("revision").alias("r"))
    r = F.col("r")
    return revs.select(
        F.lit(wiki_db).alias("wiki_db"), "page_id", "page_title", "page_namespace", "page_redirect_title",
        r["id"].alias("revision_id"), r["parentid"].alias("revision_parent_id"),
        r["timestamp"].alias("revision_timestamp"),
        r["contributor"]["id"].alias("user_id"),
        F.coalesce(r["contributor"]["username"], r["contributor"]["ip"]).alias("user_text"),
        r["contributor"]["_deleted"].isNotNull().alias("user_hidden"),
        r["minor"].isNotNull().alias("revision_minor_edit"),
        r["comment"]["_VALUE"].alias("revision_comment"), r["comment"]["_deleted"].isNotNull().alias("comment_hidden"),
        r["text"]["_VALUE"].alias("revision_text"), r["text"]["_bytes"].alias("revision_text_bytes"),
        r["text"]["_deleted"].isNotNull().alias("text_hidden"),
        F.nullif(r["sha1"], F.lit("")).alias("revision_text_sha1"), r["model"].alias("revision_content_model"),
        r["format"].alias("revision_content_format"),
    )


_LANG_VALUE = T.StructType([T.StructField("language", T.StringType()), T.StructField("value", T.StringType())])
_SNAK = T.StructType([T.StructField("snaktype", T.StringType()), T.StructField("property", T.StringType()),
                      T.StructField("datatype", T.StringType()),
                      T.StructField("datavalue", T.StructType([T.StructField("type", T.StringType()),
                                                               T.StructField("value", T.StringType())]))])
_CLAIM = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("rank", T.StringType()), T.StructField("mainsnak", _SNAK),
    T.StructField("qualifiers", T.MapType(T.StringType(), T.ArrayType(_SNAK))),
    T.StructField("references", T.ArrayType(T.StructType([
        T.StructField("hash", T.StringType()),
        T.StructField("snaks", T.MapType(T.StringType(), T.ArrayType(_SNAK)))]))),
])
ENTITY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), _LANG_VALUE)),
    T.StructField("descriptions", T.MapType(T.StringType(), _LANG_VALUE)),
    T.StructField("aliases", T.MapType(T.StringType(), T.ArrayType(_LANG_VALUE))),
    T.StructField("claims", T.MapType(T.StringType(), T.ArrayType(_CLAIM))),
    T.StructField("sitelinks", T.MapType(T.StringType(), T.StructType([
        T.StructField("site", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("badges", T.ArrayType(T.StringType()))]))),
])


def load_entity_dump(spark: SparkSession, path: str) -> DataFrame:
    """Parse JSON-lines entity dumps into a nested table.

    Labels and descriptions become ``map<language, text>``, aliases
    ``map<language, array<text>>``, claims a flat array of statements with
    their qualifiers and references, and sitelinks an array of (site,
    title, badges). Lines that are not entities (such as the brackets of a
    JSON array dump) are dropped.
    """
    raw = spark.read.text(path).select(F.regexp_replace(F.trim("value"), r",$", "").alias("line"))
    ents = raw.filter(F.col("line").startswith("{")).select(F.from_json("line", ENTITY_SCHEMA).alias("e")).select("e.*")
    return ents.select(
        "id", F.col("type").alias("typ"),
        F.transform_values("labels", lambda k, v: v["value"]).alias("labels"),
        F.transform_values("descriptions", lambda k, v: v["value"]).alias("descriptions"),
        F.transform_values("aliases", lambda k, v: F.transform(v, lambda a: a["value"])).alias("aliases"),
        F.flatten(F.map_values(F.coalesce("claims", F.create_map().cast(
            "map<string,array<struct<id:string,rank:string,mainsnak:struct<snaktype:string,property:string,"
            "datatype:string,datavalue:struct<type:string,value:string>>,qualifiers:map<string,array<struct<"
            "snaktype:string,property:string,datatype:string,datavalue:struct<type:string,value:string>>>>,"
            "references:array<struct<hash:string,snaks:map<string,array<struct<snaktype:string,property:string,"
            "datatype:string,datavalue:struct<type:string,value:string>>>>>>>>>")))).alias("claims"),
        F.map_values(F.coalesce("sitelinks", F.create_map().cast(
            "map<string,struct<site:string,title:string,badges:array<string>>>"))).alias("sitelinks"),
    )
