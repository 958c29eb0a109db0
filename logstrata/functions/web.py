"""Column expressions and predicates for request paths, referers, clients and HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.text import ColumnOrName, ascii_lower, first_match
from logstrata.schemas import MISSING


def missing_marker_to_null(text: ColumnOrName) -> Column:
    """Convert the missing-value marker in a cleansed column back to null."""
    return F.nullif(text, F.lit(MISSING))


def extract_path(request: ColumnOrName = "request") -> Column:
    """Extract the request path: everything before the first ``?``."""
    return F.substring_index(request, "?", 1)


def split_query_params(request: ColumnOrName = "request") -> Column:
    """Split the query string (everything after the first ``?``) on ``&``, dropping empty entries."""
    query = F.substr(request, F.length(extract_path(request)) + 2)
    return F.array_remove(F.split(query, "&"), "")


def extract_section(request: ColumnOrName = "request") -> Column:
    """Extract the first path segment with its leading slash, defaulting to the missing-value marker."""
    return F.coalesce(first_match(request, "^(/[^/?]*)"), F.lit(MISSING))


def referer_domain(referer: ColumnOrName = "referer") -> Column:
    """Return the lowercased domain of an https referer, or null."""
    return ascii_lower(first_match(referer, '^"?https://([^/?#:"]+)'))


def referer_page(site: str, referer: ColumnOrName = "referer") -> Column:
    """Extract the path of a referer on ``site``, normalised to match cleansed paths; null for other sites."""
    return F.regexp_replace(
        first_match(referer, rf'^"https://\Q{site}\E(/[^?#"]*)'), "[%-]", ""
    )


def agent_kind() -> Column:
    """Classify the self-reported user agent as ``unknown``, ``crawler``, ``mobile`` or ``other``."""
    agent = F.col("user_agent")
    return (
        F.when(agent == MISSING, "unknown")
        .when(agent.rlike("(?i)bot|crawl|spider"), "crawler")
        .when(agent.rlike("(?i)mobile"), "mobile")
        .otherwise("other")
    )


def agent_product() -> Column:
    """Return the user agent's product name (the text before the first slash), or the missing-value marker."""
    agent = F.col("user_agent")
    return F.when(agent == MISSING, agent).otherwise(F.substring_index(agent, "/", 1))


def is_ipv4() -> Column:
    """Match hosts that are IPv4 addresses: four dot-separated octets of up to three digits, each at most 255."""
    octet = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
    return F.col("host").rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def ipv4_network(prefix_len: int) -> Column:
    """The /8, /16 or /24 network of a host that ``is_ipv4``, without leading zeros, as in ``192.0.2.0/24``."""
    octets = F.slice(F.split("host", r"\.").try_cast("array<int>"), 1, prefix_len // 8)
    return F.concat(
        F.array_join(octets.cast("array<string>"), "."),
        F.lit(f"{'.0' * (4 - prefix_len // 8)}/{prefix_len}"),
    )


def has_time() -> Column:
    """Match rows with a non-null timestamp."""
    return F.col("timestamp").isNotNull()


def has_host() -> Column:
    """Match rows with a known host."""
    return F.col("host") != MISSING


def has_host_and_time() -> Column:
    """Match rows with both a known host and a non-null timestamp."""
    return has_host() & has_time()


def matches_endpoint(method: str, path: str) -> Column:
    """Match requests with exactly this method and path."""
    return (
        (F.col("method") == method)
        & F.col("request").startswith(path)
        & (extract_path() == path)
    )


def is_successful_get() -> Column:
    """Match GET requests with status 200."""
    return (F.col("method") == "GET") & (F.col("status_code") == 200)


def is_file() -> Column:
    """Match paths that contain a dot, which are treated as files rather than pages."""
    return extract_path().contains(".")


def is_page_view() -> Column:
    """Match GET requests with status 200 for pages rather than files."""
    return is_successful_get() & ~is_file()


def is_success() -> Column:
    """Match successful and redirect responses (status 200 to 399)."""
    return F.col("status_code").between(200, 399)


def is_refused() -> Column:
    """Match client errors (status 400 to 499)."""
    return F.col("status_code").between(400, 499)


def is_server_error() -> Column:
    """Match server errors (status 500 to 599)."""
    return F.col("status_code").between(500, 599)


def is_error() -> Column:
    """Match client and server errors (status 400 to 599)."""
    return F.col("status_code").between(400, 599)
