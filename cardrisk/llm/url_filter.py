"""URL filter: a rule list, and for addresses it does not cover, two character models of what it allows and blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w
from cardrisk.operators.ranking import unit_uniform

#: Bytes before a byte that its probability can depend on.
LONGEST_CONTEXT = 5
#: Longer addresses are scored, but no model is fitted on them.
FITTED_BYTES = 2048

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For every byte of the texts and an end mark after each: its text; itself with the 0, 1, 2, ... bytes before
    it, as one number each; and how many there are before it in its text, a start mark included."""
    source = w.text_bytes(texts)
    sizes = np.diff(source.bounds) + 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    data = np.zeros(len(owner), np.uint64)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data[place < sizes[owner] - 1] = source.data
    codes = [data]
    for length in range(1, LONGEST_CONTEXT + 1):
        # The end mark of one text is the start mark of the next.
        before = np.concatenate([np.zeros(min(length, len(data)), np.uint64), data[:-length]])
        codes.append(codes[-1] | before << np.uint64(8 * length))
    return owner, codes, place + 1


def _find(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is in a sorted table, and whether it is there at all."""
    at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
    return at, table[at] == codes if len(table) else np.zeros(len(codes), bool)


@dataclass
class MarkovPair:
    """Two byte models over shared tables, one entry for each context length.

    ``seen`` has the bytes seen after a context and ``own`` their share there in
    either model; ``contexts`` has the contexts and ``left`` the share that each
    leaves to the next shorter one.
    """

    seen: list[np.ndarray]
    own: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]

    def difference(self, texts: pa.Array) -> np.ndarray:
        """Mean log-odds per byte of every text under the first model against the second."""
        owner, codes, before = _grams(texts)
        chance = np.full((2, len(owner)), 1 / 256)
        for length, code in enumerate(codes):
            at, found = _find(code, self.seen[length])
            context, known = _find(code >> np.uint64(8), self.contexts[length])
            reached = before >= length
            for model in range(2):
                own = np.where(found, self.own[length][model][at], 0.0) if len(self.seen[length]) else 0.0
                left = np.where(known, self.left[length][model][context], 1.0) if len(self.contexts[length]) else 1.0
                chance[model] = np.where(reached, own + left * chance[model], chance[model])
        odds = np.log(chance[0]) - np.log(chance[1])
        return np.bincount(owner, odds, len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def fit_markov(first: pa.Array, second: pa.Array) -> MarkovPair:
    """Fit one model on each column of texts.

    After a context seen C times with T different bytes next, a byte seen n times
    has n / (C + T), and T / (C + T) is left to the context without its first byte
    (Witten and Bell's smoothing). A context that a model has not seen leaves all.
    """
    parts = [_grams(first), _grams(second)]
    pair = MarkovPair([], [], [], [])
    for length in range(LONGEST_CONTEXT + 1):
        codes = [part[1][length][part[2] >= length] for part in parts]
        seen = np.unique(np.concatenate(codes))
        counts = np.stack([np.bincount(np.searchsorted(seen, code), minlength=len(seen)) for code in codes])
        contexts, of = np.unique(seen >> np.uint64(8), return_inverse=True)
        total = np.stack([np.bincount(of, count, len(contexts)) for count in counts])
        types = np.stack([np.bincount(of, count > 0, len(contexts)) for count in counts])
        shares = np.maximum(total + types, 1)
        pair.seen.append(seen)
        pair.own.append(counts / shares[:, of])
        pair.contexts.append(contexts)
        pair.left.append(np.where(total > 0, types / shares, 1.0))
    return pair


def calibrate(differences: np.ndarray, allowed: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from a difference to the chance of ``allowed``, both sides weighing alike."""
    if allowed.all() or not allowed.any():
        return 1.0, 0.0
    weight = np.where(allowed, 0.5 / allowed.mean(), 0.5 / (1 - allowed.mean()))
    inputs = np.stack([differences, np.ones(len(differences))])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        # A slight pull towards 0 keeps the slope finite where the sides do not overlap.
        slope = inputs @ (weight * (allowed - chance)) - 0.01 * curve
        curvature = (inputs * weight * chance * (1 - chance)) @ inputs.T + 0.01 * np.eye(2)
        curve += np.clip(np.linalg.solve(curvature, slope), -5, 5)
    return float(curve[0]), float(curve[1])


@dataclass
class UrlModel:
    """Both character models and the curve that turns their difference into the chance that an address is allowed."""

    pair: MarkovPair | None
    slope: float = 1.0
    offset: float = 0.0

    def allowed(self, address: Column) -> Column:
        """The chance, from 0 to 1, that an address is one to allow; 1 for all if there was nothing to learn from."""
        @arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            found = [self.slope * self.pair.difference(part) + self.offset for _, part in w.slices(texts)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -700, 700))) if found else [], pa.float64())

        return chance(address) if self.pair else F.lit(1.0)


def fit_url_model(addresses: DataFrame, per_verdict: int = 20_000) -> UrlModel:
    """Fit on ``address`` and ``verdict`` (``allow`` or ``block``), with about ``per_verdict`` distinct addresses of each.

    Four fifths of them fit the character models, the rest the calibration.
    Addresses are chosen by a hash, so reruns agree; copies count once.
    """
    known = addresses.where(F.col("verdict").isNotNull() & (F.octet_length("address") <= FITTED_BYTES))
    sizes = {row["verdict"]: row["n"] for row in
             known.groupBy("verdict").agg(F.approx_count_distinct("address").alias("n")).collect()}
    if not sizes.get("allow") or not sizes.get("block"):
        return UrlModel(None)
    share = F.when(F.col("verdict") == "allow", per_verdict / sizes["allow"]).otherwise(per_verdict / sizes["block"])
    sample = (known.where(unit_uniform(F.col("address"), 12) < share).select("verdict", "address").distinct()
              .select("address", (F.col("verdict") == "allow").alias("allowed"),
                      (unit_uniform(F.col("address"), 13) < 0.8).alias("fitted")).toArrow())
    text = sample.column("address").combine_chunks()
    allowed, fitted = (sample.column(name).to_numpy() for name in ("allowed", "fitted"))
    pair = fit_markov(text.filter(pa.array(fitted & allowed)), text.filter(pa.array(fitted & ~allowed)))
    return UrlModel(pair, *calibrate(pair.difference(text.filter(pa.array(~fitted))), allowed[~fitted]))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], least: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``chance`` for each ``url``.

    The longest rule that fits decides. Other addresses are allowed if ``chance``,
    taken from how alike host and path are to what the rules allow and block, is
    at least ``least``. If the rules do not both allow and block some page, other
    pages are allowed. Null addresses and those without ``://`` have an empty host
    and path, fit no rule, and are judged as such. Columns of ``pages`` with these
    names are replaced; every row is judged by itself.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = matching_rule(host, path, rules)
    address = F.concat(host, path)
    model = fit_url_model(pages.select(address.alias("address"), found["verdict"].alias("verdict")))
    return (pages.withColumns({"host": host, "path": path, "rule": found["rule"], "chance": model.allowed(address)})
            .withColumn("verdict", F.coalesce(found["verdict"], F.when(F.col("chance") >= least, "allow").otherwise("block"))))
