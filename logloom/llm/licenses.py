"""Find the licence of files: by their own notices, else by the nearest directory above that has one.

Each line of a file, its header (the comments it begins with) and the whole text of licence files are
compared with templates of notices, headers and licences by the cosine of sparse TF-IDF vectors. All
files count for the document frequency of every term. A line or header can only reach the threshold if
it holds one of the telling terms of a template, those without which the rest of the template is too
light; so only such passages are weighed.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.licence_templates import full_texts, passages
from logloom.llm.tables import written

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)"
SIMILARITY = 0.75
# The comments that a text begins with, in the usual programming languages.
HEADER = r"""^(?:\s*+(?:/\*[\s\S]*?(?:\*/|\z)|<!--[\s\S]*?(?:-->|\z)|\"{3}[\s\S]*?(?:\"{3}|\z)|'{3}[\s\S]*?(?:'{3}|\z)|(?:#|//|--|;|%)[^\n]*+))*+"""
# Lines that only say whose work a file is; they differ from file to file.
OWNER = r"(?im)^[^a-z0-9\n(]*(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$"
BETWEEN_PARAGRAPHS = r"\n[^A-Za-z0-9\n]*(?=\n)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _vectors(templates: list[tuple[str, str]], weight: dict[str, float], similarity: float) -> tuple[list[dict], set[str]]:
    """The templates' TF-IDF vectors of length 1, a row for each term, and the telling terms."""
    rows, telling = [], set()
    for number, (licence, text) in enumerate(templates):
        vector = {t: n * weight[t] for t, n in Counter(t for t in re.split("[^a-z0-9]+", text.lower()) if t).items()}
        norm = math.sqrt(sum(v * v for v in vector.values()))
        rows += [{"licence": licence, "template": number, "term": t, "value": v / norm} for t, v in vector.items()]
        light = 0.0
        for term in sorted(vector, key=lambda t: (weight[t], t)):  # the most common first
            light += (vector[term] / norm) ** 2
            if math.sqrt(light) >= similarity - 1e-9:
                telling.add(term)
    return rows, telling


def find_licences(files: DataFrame, notices: dict[str, str] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """The licence of each file: ``doc_id``, ``path``, ``licence``, ``similarity``, ``licence_from``.

    Takes ``doc_id``, ``path`` (parts divided by ``/``) and ``text``. ``licence_from`` is ``file`` if the file
    has a notice of its own, the directory it inherits from, or NULL with ``licence`` if there is none. A
    directory's licence is that of its licence files (LICENSE, COPYING, NOTICE). If a licence file as a whole
    is like a licence, that counts before the notices in it. Among equally good notices the first by name
    counts. NULL texts have no notice, NULL paths inherit none; rows that repeat an id share the best
    notice of all of them. ``notices`` (text by licence) take the place of the known notices, headers and
    licence texts.
    """
    short, full = (list(notices.items()),) * 2 if notices else (passages(), full_texts())
    total = files.count()
    frequencies = written(files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files")), "term-files")
    inverse = lambda n: math.log((1 + total) / (1 + n)) + 1
    vocabulary = {t for _, text in short + full for t in re.split("[^a-z0-9]+", text.lower()) if t}
    # at most one row for each term of the templates
    found_in = dict(frequencies.where(F.col("term").isin(vocabulary)).collect())
    weight = {t: inverse(found_in.get(t, 0)) for t in vocabulary}
    (of_short, telling), (of_full, _) = (_vectors(templates, weight, similarity) for templates in (short, full))
    vectors = files.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([row | {"whole": whole} for whole, rows in ((False, of_short), (True, of_full)) for row in rows])),
        "array<struct<licence string, template int, term string, value double, whole boolean>>")))
    telling = [F.lit(t) for t in sorted(telling)]
    tells = lambda terms: F.exists(terms, lambda t: t.isin(telling))

    licence_file = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    passage = lambda text, whole: F.struct(F.lit(whole).alias("whole"), _terms(text).alias("terms"))
    header = F.regexp_replace(F.regexp_extract("text", HEADER, 0), OWNER, "")
    units = F.concat(F.transform(F.split("text", "\n"), lambda line: passage(line, False)),
                     F.when(header != "", F.transform(F.concat(F.array(header), F.split(header, BETWEEN_PARAGRAPHS)), lambda part: passage(part, False))).otherwise(F.array()),
                     F.when(licence_file, F.array(passage(F.regexp_replace("text", OWNER, ""), True))).otherwise(F.array()))
    found = (files.where(licence_file | tells(_terms(F.col("text")))).select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*")
             .where(F.col("whole") | tells(F.col("terms"))).select("doc_id", "whole", F.xxhash64("terms").alias("unit"), "terms").distinct())
    unit = ["doc_id", "whole", "unit"]
    counted = written(found.select(*unit, F.explode("terms").alias("term")).groupBy(*unit, "term").agg(F.count("*").alias("n")), "licence-terms")
    # only the terms that these passages hold, so that the table is small if they are few
    known = written(frequencies.join(counted.select("term").distinct(), "term", "left_semi"), "licence-term-files")
    terms = counted.join(known, "term").select(*unit, "term", (F.col("n") * (F.log(F.lit(1.0 + total) / (1 + F.col("files"))) + 1)).alias("here"))
    norms = terms.groupBy(*unit).agg(F.sqrt(F.sum(F.col("here") * F.col("here"))).alias("norm"))
    own = (terms.join(F.broadcast(vectors), ["whole", "term"]).groupBy(*unit, "licence", "template")
           .agg(F.sum(F.col("here") * F.col("value")).alias("dot")).join(norms, unit)
           .select("doc_id", "whole", "licence", (F.col("dot") / F.col("norm")).alias("similarity")).where(F.col("similarity") >= similarity)
           .groupBy("doc_id").agg(F.min(F.struct((~F.col("whole")).alias("part"), (-F.round("similarity", 9)).alias("order"), F.col("licence"))).alias("best"))
           .select("doc_id", F.col("best.licence").alias("own"), (-F.col("best.order")).alias("similarity")))

    placed = (files.select("doc_id", "path", F.regexp_extract("path", "^(.*/)?", 0).alias("directory"), F.regexp_extract("path", "[^/]*$", 0).alias("name"))
              .join(own, "doc_id", "left"))
    sources = (placed.where(F.col("own").isNotNull() & F.col("name").rlike(LICENCE_FILE)).groupBy("directory")
               .agg(F.min(F.struct((-F.col("similarity")).alias("order"), F.col("own").alias("licence"))).alias("best"))
               .select(F.col("directory").alias("above"), F.col("best.licence").alias("inherited"), (-F.col("best.order")).alias("inherited_similarity")))
    # every directory with those above it: "a/b/" is below "a/b/", "a/" and ""
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.concat(F.slice(steps, F.lit(1), n), F.array(F.lit(""))), "/"))
    nearest = (placed.select("directory").where("directory IS NOT NULL").distinct().select("directory", F.explode(above).alias("above"))
               .join(sources, "above").groupBy("directory")
               .agg(F.max_by(F.struct("above", "inherited", "inherited_similarity"), F.char_length("above")).alias("near")))
    return (placed.join(nearest, "directory", "left")
            .select("doc_id", "path", F.coalesce("own", "near.inherited").alias("licence"),
                    F.coalesce("similarity", "near.inherited_similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), "file").otherwise(F.col("near.above")).alias("licence_from")))
