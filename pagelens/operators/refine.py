"""Refinement of the raw request log: de-duplication and enrichment.

Enrichment from lookups (IP ranges, wikis) is done with joins against tables
whose size is fixed by their nature (a range table, a list of wikis), never
with per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.columns import header_map, ipv4_to_long
from pagelens.functions.hosts import normalize_host

RAW_COLUMNS = [
    "hostname", "sequence", "dt", "time_firstbyte", "ip", "cache_status", "http_status", "response_size",
    "http_method", "uri_host", "uri_path", "uri_query", "content_type", "referer", "x_forwarded_for",
    "user_agent", "accept_language", "x_analytics", "range", "x_cache", "accept", "tls",
    "webrequest_source", "year", "month", "day", "hour",
]


def dedupe_requests(raw: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Drop listed ``(hostname, sequence)`` pairs, then exact duplicate deliveries.

    ``excluded`` is a small list of known-bad pairs (broadcast anti-join). The
    de-duplication compares every raw column, so it runs before any map column
    exists. Spark plans it as an aggregation with map-side combine.
    """
    df = raw.select(*RAW_COLUMNS)
    if excluded is not None:
        df = df.join(F.broadcast(excluded.select("hostname", "sequence")), ["hostname", "sequence"], "left_anti")
    return df.dropDuplicates()


def expand_headers(df: DataFrame) -> DataFrame:
    """Add the analytics and TLS header maps, the parsed request time, page id and namespace."""
    xa = header_map(F.col("x_analytics"))
    return (df.withColumn("x_analytics_map", xa)
            .withColumn("tls_map", header_map(F.col("tls")))
            .withColumn("ts", F.try_to_timestamp(F.when(F.col("dt") != "-", F.col("dt"))))
            .withColumn("page_id", F.col("x_analytics_map")["page_id"].try_cast("bigint"))
            .withColumn("namespace_id", F.col("x_analytics_map")["ns"].try_cast("int")))


def enrich_hosts(df: DataFrame, host_col: str = "uri_host", out: str = "normalized_host") -> DataFrame:
    """Add the project parts of the request host."""
    return df.withColumn(out, normalize_host(F.col(host_col)))


def narrowest_range_segments(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Turn possibly nested IP ranges into disjoint segments labelled with their narrowest range.

    Every boundary (a range start, or the number after a range end) starts a
    segment; each segment gets the narrowest range covering it (smallest
    width, ties to the larger start). Segments are then keyed by address
    prefix buckets so that a request finds its segment with an equi-join.
    """
    spark = ranges.sparkSession
    block_starts = spark.range(0, 257).select((F.col("id") * (1 << 24)).alias("p"))
    points = (ranges.select(F.col("range_start").alias("p"))
              .union(ranges.select((F.col("range_end") + 1).alias("p")))
              .union(block_starts).distinct())
    # Boundaries are ordered within each /8 block; every block start is also
    # copied into the previous block as its closing point, so no segment
    # crosses a block and the ordering runs in parallel over 256 blocks.
    keyed = (points.select("p", F.shiftright("p", 24).alias("_blk"))
             .union(points.filter((F.col("p") % (1 << 24) == 0) & (F.col("p") > 0))
                    .select("p", (F.shiftright("p", 24) - 1).alias("_blk"))))
    w = Window.partitionBy("_blk").orderBy("p")
    segs = (keyed.withColumn("p_next", F.lead("p").over(w))
            .filter(F.col("p_next").isNotNull())
            .select(F.col("p").alias("seg_start"), (F.col("p_next") - 1).alias("seg_end")))
    r = ranges.withColumn("_width", F.col("range_end") - F.col("range_start"))
    rb = r.withColumn("_b", F.explode(F.sequence(F.shiftright("range_start", bucket_bits),
                                                 F.shiftright("range_end", bucket_bits))))
    sb = segs.withColumn("_b", F.shiftright("seg_start", bucket_bits))
    cand = (sb.join(rb, "_b")
            .filter((F.col("range_start") <= F.col("seg_start")) & (F.col("range_end") >= F.col("seg_end"))))
    best = cand.groupBy("seg_start", "seg_end").agg(
        F.min_by(F.struct(*[c for c in ranges.columns]),
                 F.struct(F.col("_width"), -F.col("range_start"))).alias("r"))
    out = best.select("seg_start", "seg_end", "r.*")
    return out.withColumn("_b", F.explode(F.sequence(F.shiftright("seg_start", bucket_bits),
                                                     F.shiftright("seg_end", bucket_bits))))


def lookup_ip(df: DataFrame, ip_col: str, segments: DataFrame, attrs: list[str], bucket_bits: int = 16) -> DataFrame:
    """Add ``attrs`` of the narrowest range holding the dotted IPv4 address in ``ip_col``.

    ``segments`` comes from :func:`narrowest_range_segments`. The join is an
    equi-join on the address prefix bucket with a range condition; adaptive
    execution broadcasts the segment table when its measured size is small
    (a typical range table) and otherwise keeps a shuffle join, splitting
    buckets that hold very many requests. Each address matches at most one
    segment, so no row is multiplied.
    """
    d = df.withColumn("_ipn", ipv4_to_long(F.col(ip_col)))
    # Rows without an IPv4 address match nothing; negative prefixes spread them over the tasks of the join.
    spread = -1 - F.pmod(F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind]), F.lit(1000))
    d = d.withColumn("_b", F.coalesce(F.shiftright("_ipn", bucket_bits), spread))
    seg = segments.select("_b", "seg_start", "seg_end", *[F.col(a).alias(f"_geo_{a}") for a in attrs])
    j = d.join(seg, (d["_b"] == seg["_b"]) & d["_ipn"].between(seg["seg_start"], seg["seg_end"]), "left")
    out = j.drop(seg["_b"]).drop(d["_b"]).drop("seg_start", "seg_end", "_ipn")
    for a in attrs:
        out = out.withColumnRenamed(f"_geo_{a}", a)
    return out


def geolocate(df: DataFrame, ip_col: str, ranges: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country, subdivision, city, network origin, ISP and AS number by address.

    Unknown or non-IPv4 addresses get country '--', 'Unknown' names and the
    'internet' network origin.
    """
    segs = narrowest_range_segments(ranges)
    attrs = ["country_code", "subdivision", "city", "network_origin", "isp", "as_number"]
    g = lookup_ip(df, ip_col, segs, attrs)
    c = countries.select(F.col("country_code").alias("_cc"), F.col("country_name").alias("_cn"),
                         F.col("continent").alias("_ct"))
    g = g.join(F.broadcast(c), g["country_code"] == c["_cc"], "left")
    return (g.withColumn("country_name", F.when(F.col("country_code").isNull(), "Unknown").otherwise(F.col("_cn")))
            .withColumn("continent", F.when(F.col("country_code").isNull(), "Unknown").otherwise(F.col("_ct")))
            .withColumn("network_origin", F.coalesce(F.col("network_origin"), F.lit("internet")))
            .withColumn("country_code", F.coalesce(F.col("country_code"), F.lit("--")))
            .drop("_cc", "_cn", "_ct"))


def _rule_value(text, pattern: str, value: str):
    if value.startswith("$"):
        return F.regexp_extract(text, pattern, int(value[1:]))
    return F.lit(value)


def enrich_agents(df: DataFrame, rules: list | None = None, spider_pattern: str | None = None) -> DataFrame:
    """Add the agent map, access method and agent type from the user agent text.

    Rules are built-in regular-expression expressions (first match wins):
    the matching rule is found once per request and each field extracts
    from that rule only, inside whole-stage code generation; no per-row
    Python and no shuffle of the requests.
    """
    from pagelens.operators.rules import AGENT_FIELDS, AGENT_RULES, SPIDER_PATTERN
    rules = rules or AGENT_RULES
    spider_pattern = spider_pattern or SPIDER_PATTERN
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    # Index of the first matching rule, found once per request; each field then
    # evaluates only the extraction of that rule.
    rule = F.lit(-1)
    for i, (pattern, _) in reversed(list(enumerate(rules))):
        rule = F.when(ua.rlike(pattern), F.lit(i)).otherwise(rule)
    df = df.withColumn("_agent_rule", rule)
    idx = F.col("_agent_rule")
    fields = {}
    for f in AGENT_FIELDS:
        expr = F.lit("Other" if f.endswith("family") else "-")
        for i, (pattern, values) in reversed(list(enumerate(rules))):
            expr = F.when(idx == i, _rule_value(ua, pattern, values[f])).otherwise(expr)
        fields[f] = expr
    agent_map = F.create_map(*[x for f in AGENT_FIELDS for x in (F.lit(f), fields[f])])
    qualifiers = (F.col("normalized_host")["qualifiers"] if "normalized_host" in df.columns
                  else F.array().cast("array<string>"))
    access = (F.when(ua.startswith("PediaApp"), F.lit("mobile app"))
              .when(F.array_contains(qualifiers, "m"), F.lit("mobile web"))
              .otherwise(F.lit("desktop")))
    spider = (fields["device_family"] == "Spider") | ua.rlike(spider_pattern)
    return (df.withColumn("user_agent_map", agent_map).withColumn("access_method", access)
            .withColumn("agent_type", F.when(spider, F.lit("spider")).otherwise(F.lit("user")))
            .drop("_agent_rule"))


def _wiki_hosts(namespaces: DataFrame) -> DataFrame:
    return namespaces.select(F.lower("hostname").alias("_wiki_host"), F.col("project_family").alias("_wiki_family")) \
        .distinct()


def enrich_referrers(df: DataFrame, namespaces: DataFrame, engines: list | None = None,
                     media_sites: list | None = None) -> DataFrame:
    """Add referrer class (none, unknown, internal, external, search engine, media site), its name and wiki.

    Internal means a wiki of the request's own project family (the mobile
    qualifier is ignored). The wiki list is a fixed-size lookup and is
    broadcast; engine and site lists are short rule lists compiled to
    expressions.
    """
    from pagelens.operators.rules import MEDIA_SITES, SEARCH_ENGINES
    engines = engines or SEARCH_ENGINES
    media_sites = media_sites or MEDIA_SITES
    ref = F.col("referer")
    host = F.lower(F.try_parse_url(ref, F.lit("HOST")))
    d = df.withColumn("_ref_host", host).withColumn("_ref_wiki_host", F.regexp_replace(host, r"\.m\.", "."))
    d = d.join(F.broadcast(_wiki_hosts(namespaces)), d["_ref_wiki_host"] == F.col("_wiki_host"), "left")
    engine = F.lit(None).cast("string")
    for pattern, name in reversed(engines):
        engine = F.when(F.col("_ref_host").rlike(pattern), F.lit(name)).otherwise(engine)
    site = F.lit(None).cast("string")
    for pattern, name in reversed(media_sites):
        site = F.when(F.col("_ref_host").rlike(pattern), F.lit(name)).otherwise(site)
    family = F.col("normalized_host")["project_family"]
    cls = (F.when(ref.isNull() | (ref == "-") | (ref == ""), F.lit("none"))
           .when(F.col("_ref_host").isNull(), F.lit("unknown"))
           .when(F.col("_wiki_family").isNotNull() & (F.col("_wiki_family") == family), F.lit("internal"))
           .when(engine.isNotNull(), F.lit("external (search engine)"))
           .when(site.isNotNull(), F.lit("external (media sites)"))
           .otherwise(F.lit("external")))
    name = F.when(cls == "external (search engine)", engine).when(cls == "external (media sites)", site) \
        .otherwise(F.lit("none"))
    wiki = F.when(F.col("_wiki_host").isNotNull(), F.regexp_replace(F.col("_wiki_host"), r"\.[^.]*$", ""))
    return (d.withColumn("referer_class", cls).withColumn("referer_name", name).withColumn("referer_wiki", wiki)
            .withColumn("referer_data", F.struct(F.col("referer_class"), F.col("referer_name")))
            .drop("_ref_host", "_ref_wiki_host", "_wiki_host", "_wiki_family"))


def flag_pageviews(df: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``is_pageview``, ``is_redirect_to_pageview`` and ``pageview_info`` (project, variant, title).

    Our rules: an article request (``/wiki/<title>``) to a known wiki host
    answered with HTML and status 200 or 304, or an app request for
    ``/api/rest_v1/page/mobile-html/<title>`` with status 200, is a page view;
    a 301 or 302 to an article path is a redirect to one. Titles are
    URL-decoded ('+' kept) with spaces as underscores.
    """
    nh = df["normalized_host"] if "normalized_host" in df.columns else None
    d = df if nh is not None else enrich_hosts(df)
    host = F.lower(F.regexp_replace(F.col("uri_host"), r"\.m\.", "."))
    d = d.withColumn("_pv_host", host)
    d = d.join(F.broadcast(_wiki_hosts(namespaces)), d["_pv_host"] == F.col("_wiki_host"), "left")
    path = F.coalesce(F.col("uri_path"), F.lit(""))
    status = F.col("http_status")
    ctype = F.coalesce(F.col("content_type"), F.lit(""))
    article = path.startswith("/wiki/") & ~path.startswith("/wiki/Special:")
    app_page = path.startswith("/api/rest_v1/page/mobile-html/")
    known = F.col("_wiki_host").isNotNull()
    is_pv = known & ((article & ctype.startswith("text/html") & status.isin("200", "304"))
                     | (app_page & (status == "200")))
    is_redirect = known & article & status.isin("301", "302")
    raw_title = F.when(article, F.substr(path, F.lit(7))).when(app_page, F.substr(path, F.lit(31)))
    title = F.regexp_replace(F.try_url_decode(F.regexp_replace(raw_title, r"\+", "%2B")), " ", "_")
    project = F.concat(F.col("normalized_host")["project"], F.lit("."), F.col("normalized_host")["project_family"])
    info = F.when(is_pv | is_redirect, F.create_map(F.lit("project"), project, F.lit("language_variant"),
                                                    F.lit("default"), F.lit("page_title"), title))
    return (d.withColumn("is_pageview", F.coalesce(is_pv, F.lit(False)))
            .withColumn("is_redirect_to_pageview", F.coalesce(is_redirect, F.lit(False)))
            .withColumn("pageview_info", info)
            .drop("_pv_host", "_wiki_host", "_wiki_family"))


def tag_requests(df: DataFrame, rules: list | None = None) -> DataFrame:
    """Add ``tags``: the names of every tag rule the request satisfies."""
    from pagelens.operators.rules import TAG_RULES
    rules = rules or TAG_RULES
    tags = F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(tag)) for tag, cond in rules])
    return df.withColumn("tags", F.array_compact(tags))


def route_subsets(tagged: DataFrame, subsets: list | None = None) -> DataFrame:
    """Copy each tagged request into every named subset whose tags it all carries (column ``subset``)."""
    from pagelens.operators.rules import SUBSETS
    subsets = subsets or SUBSETS
    names = F.array(*[F.when(F.size(F.array_except(F.array(*[F.lit(t) for t in need]), F.col("tags"))) == 0,
                             F.lit(name)) for name, need in subsets])
    return tagged.withColumn("subset", F.explode(F.array_compact(names)))


def refine_requests(raw: DataFrame, ranges: DataFrame, countries: DataFrame, namespaces: DataFrame,
                    excluded: DataFrame | None = None, record_version: str = "0.1") -> DataFrame:
    """The hourly refinement: de-duplication, header maps, host, page-view, agent, referrer and geography.

    De-duplication runs first, on the raw columns, so every later step works
    on unique rows and no map column is ever compared.
    """
    d = dedupe_requests(raw, excluded)
    d = expand_headers(d)
    d = enrich_hosts(d)
    d = flag_pageviews(d, namespaces)
    d = enrich_agents(d)
    d = enrich_referrers(d, namespaces)
    d = geolocate(d, "ip", ranges, countries)
    d = d.withColumn("geocoded_data", F.create_map(
        F.lit("continent"), F.col("continent"), F.lit("country_code"), F.col("country_code"),
        F.lit("country"), F.col("country_name"), F.lit("subdivision"), F.col("subdivision"),
        F.lit("city"), F.col("city")))
    d = d.withColumn("isp_data", F.create_map(F.lit("isp"), F.col("isp"), F.lit("autonomous_system_number"),
                                              F.col("as_number").cast("string")))
    d = tag_requests(d).withColumn("record_version", F.lit(record_version))
    return d.drop("continent", "country_code", "country_name", "subdivision", "city", "isp", "as_number",
                  "x_forwarded_for", "x_cache", "accept", "tls")
