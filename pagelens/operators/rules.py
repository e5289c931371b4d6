"""Default rule tables of the refinement jobs.

These are our own small defaults for the invented wiki family; callers pass
their own lists to the operators for other traffic.
"""

# Web search engines: (referrer host pattern, engine name).
SEARCH_ENGINES = [
    (r"(^|\.)seekr\.example$", "Seekr"),
    (r"(^|\.)duckling\.example$", "Duckling"),
    (r"(^|\.)findit\.example$", "Findit"),
    (r"(^|\.)lookup\.example$", "Lookup"),
]

# Media sites: (referrer host pattern, site name).
MEDIA_SITES = [
    (r"(^|\.)social\.example$", "Social"),
]

# User-agent rules, first match wins. Each rule is (pattern, fields); a field
# value of the form $1, $2 ... takes that capture group of the pattern.
AGENT_RULES = [
    (r"^([A-Za-z]+Bot)/([0-9.]+)", {"browser_family": "$1", "browser_major": "-", "device_family": "Spider",
                                    "os_family": "Other", "os_major": "-", "os_minor": "-", "app_version": "-"}),
    (r"^PediaApp/(([0-9]+)[0-9.]*)[^ ]* \((iPhone|iPad); (iOS) ([0-9]+)",
     {"browser_family": "PediaApp", "browser_major": "$2", "device_family": "$3", "os_family": "$4",
      "os_major": "$5", "os_minor": "0", "app_version": "$1"}),
    (r"^PediaApp/(([0-9]+)[0-9.]*)[^ ]* \((Android) ([0-9]+)",
     {"browser_family": "PediaApp", "browser_major": "$2", "device_family": "Generic Smartphone",
      "os_family": "$3", "os_major": "$4", "os_minor": "0", "app_version": "$1"}),
    (r"^Mozilla/5\.0 \((Android|Windows|Linux|Mac OS X|iOS) ([0-9]+); ([^)]+)\) Engine/[0-9]+ QuillMobile/([0-9]+)",
     {"browser_family": "Quill Mobile", "browser_major": "$4", "device_family": "$3", "os_family": "$1",
      "os_major": "$2", "os_minor": "0", "app_version": "-"}),
    (r"^Mozilla/5\.0 \((Android|Windows|Linux|Mac OS X|iOS) ([0-9]+); ([^)]+)\) Engine/[0-9]+ ([A-Za-z]+)/([0-9]+)",
     {"browser_family": "$4", "browser_major": "$5", "device_family": "$3", "os_family": "$1", "os_major": "$2",
      "os_minor": "0", "app_version": "-"}),
]

AGENT_FIELDS = ["browser_family", "browser_major", "device_family", "os_family", "os_major", "os_minor",
                "app_version"]

# Agents that declare automation in their text.
SPIDER_PATTERN = r"(?i)(bot|crawler|spider|https?://)"

# Request tags: (tag, condition as a Spark SQL expression over refined columns).
TAG_RULES = [
    ("pageview", "is_pageview"),
    ("api", "uri_path = '/w/api.php' OR uri_path LIKE '/api/rest_v1/%'"),
    ("kb", "uri_host = 'data.kb.example'"),
    ("media", "webrequest_source = 'upload'"),
    ("beacon", "uri_path LIKE '/beacon/%'"),
]

# Named subsets and the tags a request needs to belong to them.
SUBSETS = [
    ("kb_pageviews", ["kb", "pageview"]),
    ("api_requests", ["api"]),
    ("beacons", ["beacon"]),
]
