"""Rules and models for web addresses (all addresses are made up for the tests)."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from gridlens.llm import addresses

ALLOW, BLOCK = ["com/", "www.shop.com/en/"], ["shop.com/en/", "net/es/"]


def test_hosts_paths_and_rules(spark):
    cases = [("HTTPS://WWW.Shop.com/en/A?b#c", "www.shop.com", "/en/A", "www.shop.com/en/"), ("http://a.shop.com/en/1", "a.shop.com", "/en/1", "shop.com/en/"),
             ("x://eshop.com/en/", "eshop.com", "/en/", "com/"), ("http://x.com", "x.com", "", None), ("http://x.com?q=/a://b/", "x.com", "", None),
             ("http://telecom/", "telecom", "/", None), ("http://com/", "com", "/", "com/"), ("//x.net/es/", "", "", None), ("", "", "", None), (None, "", "", None),
             ("http://Ærø.net/es/\nx", "Ærø.net", "/es/\nx", "net/es/"), ("http:///es/", "", "/es/", None)]
    pages = spark.createDataFrame([(c[0], "clash", 1.5) for c in cases], "url string, host string, score double")
    host, path = addresses.host(F.col("url")), addresses.path(F.col("url"))
    found = pages.select(host, path, addresses.rule_for(host, path, [*ALLOW, *BLOCK])).collect()
    assert [tuple(r) for r in found] == [c[1:] for c in cases]
    judged = addresses.judge(pages, ALLOW, BLOCK).collect()
    assert sorted(str(r.kept.url) for r in judged) == sorted(str(c[0]) for c in cases)
    assert all(r.verdict == ("block" if r.rule in BLOCK else "allow") for r in judged if r.rule)
    assert addresses.judge(pages.limit(0), ALLOW, BLOCK).count() == 0


def test_probabilities_add_up():
    model = addresses.CharacterModel(Counter(g for t in ("abab", "abc", "") for g in addresses.grams(t)))
    for context in ("", "a", "ab", "zab", "\n\n\n\n\n\n"):
        seen = sum(math.exp(model.log(context + c)) for c in "abc\n")
        unseen = math.exp(model.log(context + "z")) * (addresses.ALPHABET - 4)
        assert math.isclose(seen + unseen, 1)


def test_models_tell_unseen_addresses_apart(spark):
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(4, 9)))
    rows = []
    for k in range(1200):
        bad = k % 3 == 0
        name, end = (f"{word('xzqkv')}-pills", "net/es") if bad else (word("aeioulnrst"), "com")
        if k >= 900:  # no rule fits these
            end = "org"
        rows.append((k, f"http://{name}.{end}/{word('abcdef')}", bad))
    pages = spark.createDataFrame(rows, "page_id int, url string, bad boolean")
    found = addresses.judge(pages, ["com/"], ["net/es/"]).where("rule is null").collect()
    assert len(found) == 300
    assert sum((r.verdict == "block") == r.kept.bad for r in found) >= 290


def test_one_kind_of_address_only(spark):
    pages = spark.createDataFrame([("http://a.com/",), ("http://b.org/",)], "url string")
    for allow, block, want in ((["com/"], [], "allow"), ([], ["com/"], "block"), ([], [], "allow")):
        assert {r.verdict for r in addresses.judge(pages, allow, block).collect()} == {want}
