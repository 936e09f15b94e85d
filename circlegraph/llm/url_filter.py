"""Allow and block rules for web addresses, matched by a bit-parallel wildcard automaton.

All glob rules are packed side by side into a few 64-bit words. One step per
character moves every rule on every address of a batch at once: a bit
advances where the next symbol of its rule accepts the character, and stays
where a wildcard does.

In a glob, ``*`` stands for any run without ``/`` and ``**`` for any run. A
site rule names a host and a path start; it fits the host, its subdomains and
every path that begins so. The longest fitting site rule decides. Where none
fits, an address is blocked if a block glob fits a whole part of its host
(between dots and hyphens), and every other is allowed.

Null addresses and those without ``://`` have an empty host and path and are
allowed. Empty tables give empty results; repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlegraph.llm.texts import ascii_lower


class SiteRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


#: Rules of the crawl: sections and whole domains.
SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)

#: Globs for host name parts of advertising, gambling, pill shops and pornography. ``*`` stays within a part.
#: Words that are also part of harmless ones, such as "ads" in "downloads", stand without it.
BLOCKED_HOST_PARTS = (
    "ads", "adserver*", "adservice*", "adclick*", "advert", "adverts", "banners", "doubleclick", "popunder*", "popads",
    "*casino*", "bet", "bets", "betting", "sportsbet*", "sportsbook*", "bookmaker*", "gambling", "jackpot*", "poker", "roulette", "slots",
    "pills", "*viagra*", "cialis", "levitra", "tramadol", "xanax",
    "*porn", "porno*", "pornhub*", "pornstar*", "xxx", "sex", "sexcam*", "escorts", "nudes", "camgirl*",
)
#: Turns what separates the parts of a host into slashes, which ``*`` does not cross.
HOST_PARTS = str.maketrans(".-_:@", "/////")


def host_globs(parts: tuple[str, ...]) -> list[str]:
    """Globs for hosts, written ``/part/part/``, that have a part which one of ``parts`` fits."""
    return [f"**/{p}/**" for p in parts]


class GlobAutomaton:
    """Simulates many anchored globs at once over the UTF-8 bytes of many strings."""

    def __init__(self, globs: list[str]):
        states = []  # (byte that moves on, bytes that stay: None, "run" or "part")
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(states))
            text, at, stay = glob.encode(), 0, None
            while at < len(text):
                if text[at : at + 1] == b"*":
                    deep = text[at : at + 2] == b"**"
                    stay = "run" if deep or stay == "run" else "part"
                    at += 1 + deep
                    continue
                states.append((text[at], stay))
                at, stay = at + 1, None
            self.last.append(len(states))
            states.append((None, stay))
        self.words = len(states) // 64 + 1
        self.moves = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for i in self.first:
            self.start[i // 64] |= np.uint64(1 << (i % 64))
        for i, (byte, stay) in enumerate(states):
            bit = np.uint64(1 << (i % 64))
            if byte is not None:
                self.moves[byte, i // 64] |= bit
            if stay:
                self.stays[:, i // 64] |= bit
            if stay == "part":
                self.stays[ord("/"), i // 64] &= ~bit

    def matches(self, strings: list[str]) -> np.ndarray:
        """A row per string and a column per glob: whether the glob fits the whole string."""
        data = [s.encode() for s in strings]
        sizes = np.array([len(x) for x in data], np.int64)
        order = np.argsort(-sizes, kind="stable")  # strings still running form a prefix
        ends = np.cumsum(sizes)
        starts, sizes = (ends - sizes)[order], sizes[order]
        text = np.frombuffer(b"".join(data), np.uint8)
        state = np.tile(self.start, (len(data), 1))
        running = len(data)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            running = int(np.searchsorted(-sizes[:running], -at, side="left"))
            byte, now = text[starts[:running] + at], state[:running]
            moved = now & self.moves[byte]
            after = (moved << np.uint64(1)) | (now & self.stays[byte])
            after[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:running] = after
        out = np.empty((len(data), len(self.last)), bool)
        for k, i in enumerate(self.last):
            out[order, k] = (state[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://``, and the path up to a query or fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[SiteRule, ...] = SITE_RULES,
    blocked: tuple[str, ...] = BLOCKED_HOST_PARTS,
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row; ``rule`` is the deciding site rule or null.

    ``rules`` and ``blocked`` are lists to maintain; ``blocked`` holds globs for whole parts of host names.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs, block_globs = [g for r in ranked for g in r.globs()], host_globs(blocked)

    @F.pandas_udf("rule string, verdict string")
    def judge(address: pd.Series, host: pd.Series) -> pd.DataFrame:
        fits = GlobAutomaton(globs).matches(address.tolist())
        site = fits.reshape(len(address), len(ranked), 2).any(axis=2)
        other = GlobAutomaton(block_globs).matches([f"/{h.translate(HOST_PARTS)}/" for h in host]).any(axis=1)
        names = np.array([r.name for r in ranked] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in ranked] + ["allow"], dtype=object)
        won = np.where(site.any(axis=1), site.argmax(axis=1) if len(ranked) else 0, len(ranked))
        verdict = np.where((won == len(ranked)) & other, "block", verdicts[won])
        return pd.DataFrame({"rule": names[won], "verdict": verdict})

    host, path = host_and_path(F.col("_url"))
    parts = pages.select(F.col(id_col), F.col(url_col).cast("string").alias("_url")).select(
        id_col, host.alias("host"), path.alias("path")
    )
    return parts.withColumn("_judged", judge(F.concat("host", "path"), F.col("host"))).select(
        id_col, "host", "path", "_judged.rule", "_judged.verdict"
    )
