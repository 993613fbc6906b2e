"""Host and path expressions: link hosts in code, storage locations, markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosts that count as the platform itself for the strict external-link check:
# exact names, and any sub-domain of the two platform domains.
INTERNAL_HOSTS = ("localhost", "127.0.0.1", "databricks.com", "azuredatabricks.net")
INTERNAL_DOMAIN_SUFFIXES = (".databricks.com", ".azuredatabricks.net")

# A link starts at http:// or https:// (exact case); its host runs to the first
# '/', ':', '?', '#', white space, quote, ')', ']' or '>'.  Looking ahead leaves
# a link inside another's host to be found as well.
LINK_HOST = r"(?U)https?://(?=([^/:?#\s'\"`)\]>]*))"

# Managed table storage marker in SQL LIKE syntax; '_' matches any character.
MANAGED_STORAGE_LIKE = "%__unitystorage%"


def link_hosts(line: Column) -> Column:
    """Lower-cased hosts of every http(s) link in a line, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(line, F.lit(LINK_HOST), 1), lambda h: F.lower(h))


def is_internal_host(host: Column) -> Column:
    exact = host.isin(*INTERNAL_HOSTS)
    suffix = None
    for s in INTERNAL_DOMAIN_SUFFIXES:
        cond = host.endswith(s)
        suffix = cond if suffix is None else (suffix | cond)
    return exact | suffix


def external_hosts(line: Column) -> Column:
    """Distinct external, non-empty link hosts of a line in first-seen order."""
    hosts = F.filter(link_hosts(line), lambda h: (h != "") & ~is_internal_host(h))
    return F.array_distinct(hosts)


def is_external_path_side(side_type: Column, path: Column) -> Column:
    """A lineage side points outside managed storage: type PATH and an unmanaged path."""
    return F.coalesce(
        (side_type == "PATH") & path.isNotNull() & ~path.like(MANAGED_STORAGE_LIKE),
        F.lit(False),
    )


def storage_location(path: Column) -> Column:
    """Coarse location of a storage path.

    URI paths keep scheme and authority (``s3://bucket``); other paths keep the
    text before their third '/' (``/Volumes/catalog``), or all of it.
    """
    uri = F.regexp_extract(path, r"^(.*?://[^/]*)", 1)
    plain = F.regexp_extract(path, r"^([^/]*/[^/]*/[^/]*)/", 1)
    return F.when(path.contains("://"), F.when(uri != "", uri).otherwise(path)).otherwise(
        F.when(plain != "", plain).otherwise(path)
    )
