"""Parsing the free-text experiment configuration with column expressions.

The configuration holds an optional project link and an optional ``segments:`` block
written as a Python dict literal. Both are read on the executors; nothing is parsed
row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow import settings as S

SEGMENTS_TYPE = "map<string,map<string,string>>"


def project_link(configuration: Column) -> Column:
    """Value after 'project:' (up to a quote, comma or space), else the first URL, else ''; cut at '#'."""
    cfg = F.coalesce(configuration, F.lit(""))
    after_key = F.regexp_extract(cfg, r'project:\s*"?([^",\s]+)', 1)
    url = F.regexp_extract(cfg, r'(https?://[^\s,"]+)', 1)
    link = F.when(after_key != "", after_key).otherwise(url)
    return F.substring_index(link, "#", 1)


def _balanced_block(text: Column) -> Column:
    """From the first '{' of ``text``: the prefix whose braces first balance, or null."""
    start = F.instr(text, "{")
    tail = F.when(start > 0, text.substr(start, F.lit(1 << 30)))

    def step(acc, i):
        ch = tail.substr(i, F.lit(1))
        depth = acc["depth"] + F.when(ch == "{", 1).otherwise(0) - F.when(ch == "}", 1).otherwise(0)
        moved = F.struct(depth.alias("depth"), F.when(depth == 0, i).otherwise(0).alias("end"))
        return F.when(acc["end"] > 0, acc).otherwise(moved)

    scan = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(tail), F.lit(1))),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("end")),
        step,
    )
    return F.when(tail.isNotNull() & (scan["end"] > 0), tail.substr(F.lit(1), scan["end"]))


def segments_block(configuration: Column) -> Column:
    """Text of the brace-balanced block after the first 'segments:', or null."""
    pos = F.instr(configuration, "segments:")
    after = F.when(pos > 0, configuration.substr(pos + F.lit(len("segments:")), F.lit(1 << 30)))
    return _balanced_block(after)


#: A quoted string, text between strings, or a quote without its partner.
PIECES = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+|['"]"""
OPEN, CLOSE = "\x01", "\x02"


def python_literal_to_json(block: Column) -> Column:
    """Make a Python dict literal readable as JSON; text inside quotes stays as it is.

    Outside quotes True, False and None become text, trailing commas go, JSON's own true,
    false and null make the block unreadable, and strings that follow each other are one.
    """
    def piece(p: Column) -> Column:
        inner = F.regexp_replace(p.substr(F.lit(2), F.length(p) - 2), r"\\'", "'")
        quoted = F.concat(F.lit(OPEN), F.regexp_replace(inner, r'(?<!\\)"', r'\\"'), F.lit(CLOSE))
        bare = F.regexp_replace(p, r"\b(true|false|null)\b", "?")
        bare = F.regexp_replace(bare, r"\b(True|False|None)\b", f"{OPEN}$1{CLOSE}")
        bare = F.regexp_replace(bare, r",\s*([}\]])", "$1")
        return F.when((F.length(p) > 1) & p.substr(1, 1).isin("'", '"'), quoted).otherwise(bare)

    text = F.array_join(F.transform(F.regexp_extract_all(block, F.lit(PIECES), F.lit(0)), piece), "")
    return F.translate(F.regexp_replace(text, rf"{CLOSE}\s*{OPEN}", ""), OPEN + CLOSE, '""')


def segments_map(configuration: Column) -> Column:
    """Segment name -> options map, falling back to the single all-users segment."""
    entries = F.map_entries(F.from_json(python_literal_to_json(segments_block(configuration)), SEGMENTS_TYPE))
    later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])
    parsed = F.map_from_entries(F.filter(entries, lambda e, i: ~later(e, i)))  # of a repeated name the last counts
    fallback = F.create_map(
        F.lit(S.DEFAULT_SEGMENT),
        F.create_map(*[x for k, v in S.DEFAULT_SEGMENT_OPTIONS.items() for x in (F.lit(k), F.lit(v))]),
    )
    return F.coalesce(parsed, fallback)


def client_tokens(clients: Column) -> Column:
    """Every maximal run of Unicode letters, digits and '_' in the client list, or the defaults."""
    tokens = F.regexp_extract_all(F.coalesce(clients, F.lit("")), F.lit(r"[\p{L}\p{N}_]+"), 0)
    defaults = F.array(*[F.lit(c) for c in S.DEFAULT_CLIENTS])
    return F.when(F.size(tokens) > 0, tokens).otherwise(defaults)
