"""URL allowlist and blocklist filtering, with decisions propagated to page aliases.

Blocked content is often reachable at other URLs. Redirects and canonical links form a graph of
these aliases, and decisions are propagated within each connected component. The implementation
uses only DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier, alias_columns
from candlewick.llm.components import connected_components
from candlewick.llm.corpus import ascii_lower, null_to_empty
from candlewick.llm.staging import Workspace, skew_safe_join, materialize

RULES_SCHEMA = "host string, path string, action string"

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# HTML comments and scripts, where tags are plain text rather than markup.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link\s(?:[^<>]*\s)?rel\s*=\s*["']?canonical\b[^<>]*>"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?:[^<>]*\s)?http-equiv\s*=\s*["']?refresh\b[^<>]*>"""
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, in ASCII lowercase."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify the page. Return null if no host."""
    path_and_query = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.concat(
        F.lit("://"), F.nullif(extract_host(url), F.lit("")), path_and_query
    )


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url``. Dot segments are not normalized."""
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    path = extract_path(base_url)
    directory = F.regexp_extract(path, "^(.*)/", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site_root, link))
        .when(link.startswith("?"), F.concat(site_root, path, link))
        .when(link.rlike("^[^#]"), F.concat(site_root, directory, F.lit("/"), link))
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a (``url``, ``target``) row for each alias of a page.

    Aliases are the canonical link, the meta refresh target and the URL without tracking parameters.
    """
    url, html = F.col("url"), F.col("html")

    def extract_tag_link(tag_pattern: str, attribute: str) -> Column:
        value_pattern = rf"""(?i)[\s;,]{attribute}\s*=\s*["']?\s*([^"'\s>]*)"""
        link = F.regexp_extract(
            F.regexp_extract(html, tag_pattern, 0), value_pattern, 1
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    clean_url = F.regexp_replace(
        F.substring_index(url, "#", 1), _TRACKING_PARAM_PATTERN, ""
    )
    links = F.array(
        extract_tag_link(_CANONICAL_TAG_PATTERN, "href"),
        extract_tag_link(_REFRESH_TAG_PATTERN, "url"),
        F.when(url.rlike(_TRACKING_PARAM_PATTERN), F.rtrim(clean_url, F.lit("?&"))),
    )
    clean_pages = pages.select(
        "url",
        with_pushdown_barrier(
            html=F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
        ),
    )
    page_links = clean_pages.select("url", F.explode(links).alias("link")).filter(
        "link != ''"
    )
    return page_links.select("url", _resolve_link(F.col("link"), url).alias("target"))


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address``, ``rule`` and ``allows`` for each address's longest match, if any."""
    rules = rules.filter(
        F.col("action").isin("allow", "block") & (F.col("host") != "")
    ).select(
        *alias_columns(
            domain=ascii_lower(F.col("host")),
            prefix=null_to_empty("path"),
            allows=F.col("action") == "allow",
        )
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    address = F.col("address")
    url_parts = addresses.select(
        "address",
        with_pushdown_barrier(host=extract_host(address), path=extract_path(address)),
    )
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    candidates = url_parts.select(
        "address", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = skew_safe_join(candidates, rules, "domain", "address").filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix").alias("rule")
    best_match = F.max(F.struct(F.length(rule), "allows", rule)).alias("best")
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.allows")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    A row of ``rules`` (``RULES_SCHEMA``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and allow wins ties. A page with no
    matching rule is blocked if one of its aliases is blocked and none is explicitly allowed.
    Aliases come from ``extract_alias_links`` and from a crawler's ``redirects`` (``url``,
    ``target``), and do not have to appear in ``pages``.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``
    (allow or block) and ``alias_rule`` (the rule inherited from an alias, if any).

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links. Rules without a host or a known action are ignored. Each input row produces exactly one
    output row regardless of its id, and extra columns are ignored.
    """
    url, address = F.col("url"), F.col("address")
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    parsed_pages = pages.select(
        "page_id",
        "url",
        with_pushdown_barrier(
            host=extract_host(url), path=extract_path(url), address=_normalize_url(url)
        ),
    )
    with Workspace(pages.sparkSession, "url-filter") as workspace:
        edges = workspace.store(links).select(
            *alias_columns(a=_normalize_url(url), b=_normalize_url(F.col("target")))
        )
        aliases = connected_components(edges, workspace).toDF("address", "component")
        members = aliases.union(
            aliases.select("component").distinct().select("component", "*")
        )
        all_addresses = parsed_pages.select("address").union(members.select("address"))
        rule_matches = workspace.store(
            _match_longest_rules(all_addresses.filter(address.isNotNull()), rules)
        )

        top_priority_rule = F.max(F.struct("allows", "rule")).alias("alias")
        matched_members = members.join(rule_matches, "address")
        component_rules = workspace.store(
            matched_members.groupBy("component").agg(top_priority_rule)
        )
        unmatched_members = members.join(rule_matches, "address", "left_anti")
        inherited_rules = skew_safe_join(
            unmatched_members, component_rules, "component", "address"
        ).select("address", "alias.allows", F.col("alias.rule").alias("alias_rule"))
        decisions = materialize(
            rule_matches.unionByName(inherited_rules, allowMissingColumns=True),
            "url-decisions",
        )

    verdict = F.when(~F.col("allows"), "block").otherwise("allow").alias("verdict")
    pages_with_decisions = skew_safe_join(
        parsed_pages, decisions, "address", "page_id", "left"
    )
    return pages_with_decisions.select(
        "page_id", "url", "host", "path", "rule", verdict, "alias_rule"
    )
