"""Allow or block web addresses: by rules where one fits, else by the likelihood of their characters.

Two variable-order Markov models, one of accepted and one of rejected addresses, give every character a
probability after the longest context they have seen.  The mean log ratio over an address is calibrated
on addresses that neither model has learnt from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from gridlens.llm.quality import calibrate
from gridlens.llm.text import map_text

ALLOW, BLOCK = "allow", "block"
#: Characters of an n-gram: the longest context, and the one that follows it.
ORDER = 7
#: What surrounds an address in a model.
EDGE = "\n"
#: Characters that the lowest order of a model spreads its probability over.
ALPHABET = 256
#: n-grams whose log ratio one task remembers.
MOST_SEEN = 500_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to '?' or '#'; empty without a '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of the rules that fit, or null.

    A rule is a host and the start of a path (``example.com/en/``); it fits the host and all its
    subdomains.  The rules become one expression, so this is for lists of up to some hundreds.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


class CharacterModel:
    """Interpolated probabilities (Witten and Bell) of all n-grams seen, and the weight left for others after each context."""

    def __init__(self, counts: Counter[str]):
        self.seen: dict[str, float] = {}
        self.rest: dict[str, float] = {}
        for size in range(1, ORDER + 1):
            own: Counter[str] = Counter()
            for gram, n in counts.items():
                own[gram[-size:]] += n
            total, kinds = Counter(), Counter()
            for gram, n in own.items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            self.rest.update((c, kinds[c] / (total[c] + kinds[c])) for c in total)
            for gram, n in own.items():
                lower = self.seen[gram[1:]] if size > 1 else 1 / ALPHABET
                self.seen[gram] = n / (total[gram[:-1]] + kinds[gram[:-1]]) + self.rest[gram[:-1]] * lower

    def log(self, gram: str) -> float:
        """The log probability of the last character after the others."""
        weight = 1.0
        while gram:
            if gram in self.seen:
                return math.log(weight * self.seen[gram])
            weight *= self.rest.get(gram[:-1], 1.0)
            gram = gram[1:]
        return math.log(weight / ALPHABET)


def grams(text: str) -> list[str]:
    """The n-gram that ends at each character of an address and at its end."""
    whole = EDGE * (ORDER - 1) + text + EDGE
    return [whole[k : k + ORDER] for k in range(len(text) + 1)]


class AddressModel:
    """The two models and the calibration of their mean log ratio."""

    def __init__(self, accepted: CharacterModel, rejected: CharacterModel, slope: float = 1.0, intercept: float = 0.0):
        self.accepted, self.rejected, self.slope, self.intercept = accepted, rejected, slope, intercept

    def ratios(self):
        """A function from an address to its mean log ratio; it remembers the n-grams it has met."""
        seen: dict[str, float] = {}

        def ratio(text: str) -> float:
            if len(seen) > MOST_SEEN:
                seen.clear()
            total = 0.0
            for gram in (found := grams(text)):
                value = seen.get(gram)
                if value is None:
                    value = seen[gram] = self.accepted.log(gram) - self.rejected.log(gram)
                total += value
            return total / len(found)

        return ratio

    def scorer(self):
        ratio = self.ratios()

        def score(body: bytes | None) -> tuple[float]:
            margin = self.slope * ratio((body or b"").decode("utf-8", "replace")) + self.intercept
            return (1 / (1 + math.exp(-min(max(margin, -30.0), 30.0))),)

        return score


def _sample(addresses: DataFrame, characters: int) -> list[str]:
    """Distinct addresses of about ``characters`` characters in all at most, chosen by a hash: the same ones in each run."""
    addresses = addresses.select("address").distinct()
    there = addresses.agg(F.sum(F.length("address"))).first()[0] or 0
    if there > characters:
        addresses = addresses.where(F.pmod(F.xxhash64(F.lit("sample"), "address"), F.lit(1 << 30)) < int((1 << 30) * characters / there))
    return sorted(r["address"] for r in addresses.collect())


def train(labelled: DataFrame, address: str = "address", verdict: str = "verdict", max_characters: int = 500_000) -> AddressModel:
    """Learn from addresses marked 'allow' or 'block', from about ``max_characters`` characters of each at most.

    Each distinct address counts once.  Four fifths of them fill the models, the rest calibrates them.
    With one verdict only, everything scores on its side of a half; without any, a half.
    """
    rows = labelled.select(F.col(address).alias("address"), F.col(verdict).alias("verdict")).where(F.col("address").isNotNull())
    found = [_sample(rows.where(F.col("verdict") == v), max_characters) for v in (ALLOW, BLOCK)]
    held = [own[::5] if len(own) >= 10 else own for own in found]
    fill = [[x for k, x in enumerate(own) if k % 5] if len(own) >= 10 else own for own in found]
    model = AddressModel(*[CharacterModel(Counter(g for text in own for g in grams(text))) for own in fill])
    if not all(found):
        model.slope, model.intercept = 0.0, float(bool(found[0])) - float(bool(found[1]))
        return model
    ratio = model.ratios()
    margins = np.array([ratio(text) for own in held for text in own])
    model.slope, model.intercept = calibrate(margins, np.repeat([True, False], [len(own) for own in held]))
    return model


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url", keep: Sequence[str] | None = None,
          max_characters: int = 500_000) -> DataFrame:
    """The verdict on every page: ``kept`` (struct of ``keep``, default all), ``host``, ``path``, ``rule``, ``score``, ``verdict``.

    Addresses (host and path) that a rule decides teach the models, which decide the others: 'allow'
    where ``score``, the probability of acceptance, is at least a half.  A null url and one without
    '://' have an empty host and path and are judged as an empty address.  Every input row gives one row.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (pages.columns if keep is None else keep)]).alias("row")
    parts = pages.select(kept, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ruled = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), [*allow, *block])).withColumn("address", F.concat("host", "path"))
    by_rule = F.when(F.col("rule").isin(list(block)), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    model = train(ruled.where(F.col("rule").isNotNull()).withColumn("verdict", by_rule), max_characters=max_characters)
    shared = pages.sparkSession.sparkContext.broadcast(model)
    scored = map_text(ruled, [StructField("score", DoubleType())], lambda: shared.value.scorer(), "address", ["row", "host", "path", "rule"])
    found = scored.select(F.col("kept.row").alias("kept"), "kept.host", "kept.path", "kept.rule", "score")
    return found.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= 0.5, ALLOW).otherwise(BLOCK)))
