"""License scan: which license covers each file of a tree.

Words of license files and file headers are weighed by TF-IDF and compared with templates by
cosine, as joins on words. A file without a license of its own inherits that of the nearest
directory above it that holds one, found by joining every ancestor path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import saved

# The wording by which licenses are known: paragraphs of their texts, standard file headers,
# titles, short notices and machine-readable lines.
TEMPLATES = {
    "MIT": [
        "released under the mit license",
        "the mit license mit",
        "spdx-license-identifier mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:"""],
    "ISC": [
        "isc license",
        "spdx-license-identifier isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies."""],
    "BSD-3-Clause": [
        "bsd 3-clause license",
        "spdx-license-identifier bsd-3-clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
        """3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission."""],
    "Apache-2.0": [
        "licensed under the apache license version 2.0",
        "apache license version 2.0 january 2004 http://www.apache.org/licenses",
        "spdx-license-identifier apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""],
    "GPL-3.0": [
        "this work is licensed under the gnu general public license version 3",
        "gnu general public license version 3 29 june 2007",
        "spdx-license-identifier gpl-3.0-or-later",
        "spdx-license-identifier gpl-3.0-only",
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of
        the License, or (at your option) any later version."""],
    "GPL-2.0": [
        "gnu general public license version 2 june 1991",
        "spdx-license-identifier gpl-2.0-or-later",
        "spdx-license-identifier gpl-2.0-only",
        """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of
        the License, or (at your option) any later version."""],
    "CC-BY-NC-4.0": [
        "licensed under cc by-nc 4.0",
        "spdx-license-identifier cc-by-nc-4.0"],
}
NOTICE_WORDS = r"(?i)licen[sc]e|copyright|redistribution|permission"
SIMILARITY = 0.8  # least cosine of a notice to a template


def terms(text: Column) -> Column:
    """Lower-cased words, with marks at their ends dropped."""
    return F.filter(F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.regexp_replace(
        w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")), lambda w: w != "")


def notices(files: DataFrame) -> DataFrame:
    """``path, line, notice``: what speaks of a license in every file, line by line and, where a
    notice is wrapped or stands in a comment block, paragraph by paragraph."""
    text = F.coalesce("text", F.lit(""))
    lines = files.select("path", F.posexplode(F.split(text, r"\r?\n")).alias("line", "notice"))
    blocks = (files.filter(F.col("text").rlike(NOTICE_WORDS))
              .select("path", F.posexplode(F.split(text, r"\r?\n[^\p{L}\p{N}\n]*\r?\n")).alias("line", "notice"))
              .filter(F.col("notice").contains("\n")))
    return lines.unionByName(blocks).filter(F.col("notice").rlike(NOTICE_WORDS))


def matched(spark: SparkSession, files: DataFrame, templates: dict[str, list[str]] | None = None,
            similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, score``: the template nearest to a notice of each file.

    Files without a notice near any template give no row. Ties go to the better score, then to
    the earlier line, then by name. Equal notices are compared once, however many files hold them.
    """
    rows = [(name, f"{name} {n}", wording) for name, wordings in (templates or TEMPLATES).items()
            for n, wording in enumerate(wordings)]
    known = spark.createDataFrame(rows, "license string, template string, wording string")
    count = float(len(rows))
    words = known.select("license", "template", F.explode(terms(F.col("wording"))).alias("term")) \
                 .groupBy("license", "template", "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = words.groupBy("term").agg((F.log(F.lit(count + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    unseen = F.log(F.lit(count + 1)) + 1
    weights = words.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    template = F.broadcast(weights.join(norms, "template").select(
        "term", "license", "template", (F.col("w") / F.col("norm")).alias("template_w")))

    found = saved(notices(files).withColumn("notice_id", F.unhex(F.md5("notice"))), "notices")
    # A text block may hold many thousand words: they carry its short id, never the block itself.
    counts = (found.select("notice_id", "notice").distinct()
              .select("notice_id", F.explode(terms(F.col("notice"))).alias("term"))
              .groupBy("notice_id", "term").agg(F.count(F.lit(1)).alias("tf"))
              .join(F.broadcast(idf), "term", "left")
              .withColumn("w", F.col("tf") * F.coalesce("idf", unseen)))
    lengths = counts.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    cosine = (counts.join(template, "term").groupBy("notice_id", "license", "template")
              .agg(F.sum(F.col("w") * F.col("template_w")).alias("dot")).join(lengths, "notice_id")
              .withColumn("score", F.round(F.col("dot") / F.col("length"), 6))
              .filter(F.col("score") >= similarity))
    best = cosine.groupBy("notice_id").agg(F.min(F.struct((-F.col("score")).alias("rank"), "license"))
                                           .alias("best"))
    return (found.select("path", "line", "notice_id").join(best, "notice_id").groupBy("path")
            .agg(F.min(F.struct("best.rank", "line", "best.license")).alias("best"))
            .select("path", "best.license", (-F.col("best.rank")).alias("score")))


def ancestors(path: Column) -> Column:
    """The directories above ``path``, from the root ``""`` down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan(spark: SparkSession, files: DataFrame, license_file: str = r"(?i)^(licen[sc]e|copying)(\..*)?$",
         similarity: float = SIMILARITY) -> DataFrame:
    """One row per file of ``path, text`` (other columns stay): ``license, score, found_in``.

    ``found_in`` is the file itself, or the directory whose license file covers it; all three
    are null where nothing covers the file. A null text holds no notice and a null path lies in
    no directory. Of several license files in one directory the best match counts. Repeated
    rows each get their result; an empty table gives no rows.
    """
    own = saved(matched(spark, files.select("path", "text").filter("path IS NOT NULL"),
                        similarity=similarity), "licenses")
    name, folder = F.element_at(F.split("path", "/"), -1), F.element_at(ancestors(F.col("path")), -1)
    covering = (own.filter(name.rlike(license_file)).groupBy(folder.alias("folder"))
                .agg(F.min(F.struct((-F.col("score")).alias("rank"), "license")).alias("best"))
                .select("folder", "best.license", (-F.col("best.rank")).alias("score")))
    folders = files.select(F.element_at(ancestors(F.col("path")), -1).alias("in_folder")) \
                   .filter("in_folder IS NOT NULL").distinct()
    above = folders.select("in_folder", F.explode(F.concat(
        F.when(F.col("in_folder") != "", ancestors(F.col("in_folder"))).otherwise(
            F.array().cast("array<string>")), F.array("in_folder"))).alias("folder"))
    inherited = (above.join(covering, "folder").groupBy("in_folder")
                 .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "license", "score"))
                      .alias("near")))
    own = own.select(F.col("path").alias("_path"), F.col("license").alias("_license"),
                     F.col("score").alias("_score"))
    return (files.withColumn("in_folder", folder)
            .join(own, F.col("path") == F.col("_path"), "left").join(inherited, "in_folder", "left")
            .select(*[c for c in files.columns if c != "text"],
                    F.coalesce("_license", "near.license").alias("license"),
                    F.coalesce("_score", "near.score").alias("score"),
                    F.when(F.col("_license").isNotNull(), F.col("path"))
                    .otherwise(F.col("near.folder")).alias("found_in")))
