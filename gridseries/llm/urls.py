"""URL filters: listed hosts and paths first, then a weighted vocabulary.

A listed rule decides where one fits. All other URLs are searched for the terms of a vocabulary, in
one pass of an Aho-Corasick automaton whatever the number of terms. One strict term rejects a URL;
soft terms, which also stand in harmless ones, reject it if several different ones occur.
"""

from __future__ import annotations

import re
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import arrow_udf

#: Terms stand alone in a URL: no letter goes before or after. A term that ends in ``*`` may go on.
STRICT = "adult-x* camgirl* content-farm* escort* hentai* link-farm* milf* nsfw porn* sexcam* spam-farm* viagra* warez* xxx*"
SOFT = "ad ads adult bet bets betting bonus casino cheap clicks crack download farm free jackpot loan loans lottery pill pills poker popup replica sex slots spam torrent track tracker tracking win winner"
SOFT_NEEDED = 2
VERDICT = "struct<host: string, path: string, rule: string, verdict: string, strict: int, soft: int>"
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands after the first ``://`` up to a query or fragment; both empty without one."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


@lru_cache(maxsize=4)
def _automaton(strict: str, soft: str) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, certain in ((soft, False), (strict, True)):
        for term in terms.split():
            found.add_word(term.rstrip("*"), (term.rstrip("*"), certain, term.endswith("*")))
    if len(found):
        found.make_automaton()
    return found


def count_terms(text: str, strict: str = STRICT, soft: str = SOFT) -> tuple[int, int]:
    """How many different strict and soft terms occur in a text, without case."""
    text, hits, automaton = text.lower(), (set(), set()), _automaton(strict, soft)
    for last, (term, certain, goes_on) in automaton.iter(text) if len(automaton) else ():
        first = last + 1 - len(term)
        if not text[max(first - 1, 0) : first].isalpha() and (goes_on or not text[last + 1 : last + 2].isalpha()):
            hits[not certain].add(term)
    return len(hits[0]), len(hits[1])


def fitting_rule(host: str, path: str, paths: dict[str, list[str]]) -> str | None:
    """The longest rule for the host, or a domain above it, whose path begins the given one.

    ``paths`` lists the paths of the rules for each host.
    """
    labels = host.split(".")
    domains = [".".join(labels[k:]) for k in range(len(labels))]
    return max((h + p for h in domains for p in paths.get(h, ()) if path.startswith(p)), key=len, default=None)


def judge_url(url: Column | str, rules: dict[str, str], strict: str = STRICT, soft: str = SOFT, needed: int = SOFT_NEEDED) -> Column:
    """Judge URLs: a struct of ``host``, ``path``, ``rule``, ``verdict`` and the terms found.

    ``rules`` maps hosts with the beginning of a path, such as ``example.org/ads/``, to ``allow`` or
    ``block``. They hold for all subdomains too, and the longest that fits decides; ``rule`` names it.
    Elsewhere ``rule`` is null, and the URL is blocked if its host and path, percent signs decoded,
    hold one ``strict`` term or ``needed`` different ``soft`` ones. A null URL, or one without
    ``://``, has an empty host and path and is allowed. The rules go to every task, so they must be
    a list that a person could keep, not a table.
    """
    paths: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        paths.setdefault(host, []).append(slash + path)

    @arrow_udf(VERDICT)
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for url in urls:
            host, path = host_and_path(url.as_py())
            rule = fitting_rule(host, path, paths)
            certain, vague = count_terms(unquote(host + path), strict, soft)
            verdict = rules[rule] if rule else "block" if certain or vague >= needed else "allow"
            rows.append({"host": host, "path": path, "rule": rule, "verdict": verdict, "strict": certain, "soft": vague})
        return pa.array(rows, pa.struct([*((x, pa.string()) for x in ("host", "path", "rule", "verdict")), ("strict", pa.int32()), ("soft", pa.int32())]))

    return judge(F.col(url) if isinstance(url, str) else url)
