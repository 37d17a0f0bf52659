"""Find license statements in documents.

Two detectors: places of fixed phrases, and an exact containment join of documents with license
notices.  For the join, tokens are ordered by their frequency in the corpus; a document can only
contain the needed share of a notice if it holds one of the notice's rarest tokens (prefix filter),
has enough of the notices' tokens (length filter), and has enough left from the first common token on
(positional filter).  Documents that pass are compared window by window: overlapping runs of words a
little longer than the notice, so it is found however its lines are wrapped, but not in scattered words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases (normalised words) and the label each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Common license notices, whole and by their opening words (which often stand alone), and their labels.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
               "the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required "
               "by applicable law or agreed to in writing software distributed under the license is distributed on an as is "
               "basis without warranties or conditions of any kind either express or implied see the license for the specific "
               "language governing permissions and limitations under the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met 1 redistributions of source code must retain the above copyright notice this list "
            "of conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright "
            "notice this list of conditions and the following disclaimer in the documentation and or other materials "
            "provided with the distribution this software is provided by the copyright holders and contributors as is and "
            "any express or implied warranties including but not limited to the implied warranties of merchantability and "
            "fitness for a particular purpose are disclaimed in no event shall the copyright holder or contributors be "
            "liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
            "to procurement of substitute goods or services loss of use data or profits or business interruption however "
            "caused and on any theory of liability whether in contract strict liability or tort including negligence or "
            "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation either version 3 of the license or at your option "
            "any later version this program is distributed in the hope that it will be useful but without any warranty "
            "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general "
            "public license for more details you should have received a copy of the gnu general public license along with "
            "this program if not see https www gnu org licenses"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the software the "
            "software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the "
            "authors or copyright holders be liable for any claim damages or other liability whether in an action of "
            "contract tort or otherwise arising from out of or in connection with the software or the use or other dealings "
            "in the software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
            "distributed with this file you can obtain one at https mozilla org mpl 2 0"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _SEPARATORS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def phrase_places(found: Column, phrase: str) -> Column:
    """Word numbers (from 0) at which the words of a phrase stand one after the other."""
    parts = phrase.split()

    def at(word: Column, k: Column) -> Column:
        same = word == parts[0]
        for step, part in enumerate(parts[1:], 1):
            same = same & F.coalesce(F.get(found, k + step) == part, F.lit(False))
        return F.when(same, k.cast("long"))

    return F.filter(F.transform(found, at), lambda x: x.isNotNull())


def notice_order(documents: DataFrame, text: str, notices: Sequence[tuple[str, str]]) -> list[str]:
    """The tokens of the notices, rarest in the corpus first (as many rows as the notices have tokens)."""
    tokens = sorted({w for _, notice in notices for w in notice.split()})
    counted = (documents.select(F.explode(F.array_intersect(words(F.col(text)), _strings(tokens))).alias("token"))
               .groupBy("token").count().collect())
    often = {r["token"]: r["count"] for r in counted}
    return sorted(tokens, key=lambda w: (often.get(w, 0), w))


def find_licenses(documents: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                  phrases: dict[str, str] | None = None, notices: Sequence[tuple[str, str]] = NOTICES,
                  containment: float = 0.9) -> DataFrame:
    """License labels of each document.

    Returns ``kept`` (a struct of the columns ``keep``, default all), ``n_words``, ``places`` (word
    numbers of all phrases), ``phrase_labels``, ``notices`` (label and containment of each notice that
    some run of words contains to the asked share), ``labels`` (of both detectors, distinct and sorted) and
    ``score``: 1 with a phrase, else the best containment, else 0.  Null and empty texts have no words
    and no labels.  Every input row gives one row.
    """
    phrases = PHRASES if phrases is None else phrases
    order = notice_order(documents, text, notices)
    rank = {w: k for k, w in enumerate(order)}
    plans = []
    for label, notice in notices:
        tokens = sorted(set(notice.split()), key=rank.__getitem__)
        need = math.ceil(containment * len(tokens) - 1e-9)
        plans.append((label, tokens, need, tokens[: len(tokens) - need + 1], len(notice.split())))
    rare = sorted({w for *_, prefix, _ in plans for w in prefix})

    row = F.struct(*[F.col(f"`{c}`") for c in (documents.columns if keep is None else keep)]).alias("kept")
    read = documents.select(row, words(F.col(text)).alias("words"))
    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    none = F.array().cast("array<bigint>")
    read = read.withColumn("joined", joined).select(
        "kept", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", _strings(rare)), F.col("words")).alias("searched"),
        *[F.when(F.contains("joined", F.lit(f" {p} ")), phrase_places(F.col("words"), p)).otherwise(none).alias(f"place{k}")
          for k, p in enumerate(phrases)])

    def most(own: Column, size: int) -> Column:
        """The most tokens of a notice of ``size`` words in one window; every run of ``size`` words lies in a window."""
        slack = size // 4
        starts = F.sequence(F.lit(1), F.greatest(F.size("searched"), F.lit(1)), F.lit(slack + 1))
        return F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(own, F.slice("searched", at, size + slack)))))

    def contained(block: Column) -> Column:
        """The notices that a document contains; ``block`` has its notice tokens, rarest first."""
        found = []
        for label, tokens, need, prefix, size in plans:
            own = _strings(tokens)
            first = F.array_position(block, F.element_at(F.array_intersect(block, own), 1))
            passes = (F.size(block) >= need) & F.arrays_overlap(block, _strings(prefix)) & (F.size(block) - first + 1 >= need)
            common = F.when(passes & (F.size(F.array_intersect(own, block)) >= need), most(own, size))
            found.append(F.struct(F.lit(label).alias("label"), common.alias("n"), F.lit(need).alias("need"), F.lit(len(tokens)).alias("of")))
        enough = F.filter(F.array(*found), lambda x: x["n"] >= x["need"])
        return F.array_distinct(F.transform(enough, lambda x: F.struct(x["label"].alias("label"), (x["n"] / x["of"]).alias("share"))))

    read = read.withColumn("block", F.array_intersect(_strings(order), "searched"))
    found = read.withColumn("notices", F.when(F.size("block") > 0, contained(F.col("block"))).otherwise(
        F.array().cast("array<struct<label:string,share:double>>")))
    places = [F.col(f"place{k}") for k in range(len(phrases))]
    labels = F.array_sort(F.array_distinct(F.filter(F.array(*[
        F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(places, phrases.values(), strict=True)]), lambda x: x.isNotNull())))
    return found.select(
        "kept", "n_words", F.array_sort(F.concat(*places)).alias("places"), labels.alias("phrase_labels"), "notices",
    ).select(
        "*", F.array_sort(F.array_union("phrase_labels", F.transform("notices", lambda x: x["label"]))).alias("labels"),
        F.when(F.size("phrase_labels") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))).alias("score"))
