"""Licence notices in texts, by likeness to templates over word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Licence identifier and one sentence by which a text states it.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v.2.0."),
    # As it is cut after "v.", its version stands in the next passage.
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]
#: Words that tell licences and versions of almost the same wording apart; "not" turns a notice round.
TELLING = [*"0123456789", "lesser", "affero", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives",
           "apache", "mit", "mozilla", "not"]
#: A licence whose text holds all of another's, and that other one.
INCLUDES = ("BSD-3-Clause", "BSD-2-Clause")
#: Ends of lines, and blanks after a full stop, colon, question or exclamation mark.
PASSAGE_END = r"\n|(?<=[.:!?])\s+"


def _words(passage: Column) -> Column:
    """Letters and digits in lower case, everything else one blank."""
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _telling(words: Column) -> Column:
    return F.concat_ws(" ", F.array_sort(F.array_intersect(words, F.array(*[F.lit(word) for word in TELLING]))))


def scan(documents: DataFrame, likeness: float = 0.8) -> DataFrame:
    """(doc_id, license, dice, passages): the licences a document states, and its best match for each.

    A passage is a line or sentence; sentences that run over several lines
    are also taken whole. It matches a template when the Dice coefficient
    of their sets of word pairs is at least ``likeness``, and counts for the
    template it is most like. Names and version numbers must agree exactly,
    as licences of one family differ in little else. A passage so short or long that it cannot
    reach that is dropped before its pairs are formed or looked up. The
    templates are a short constant list, hence the broadcast. Documents
    without a notice, null and empty texts give no row. Repeated doc_ids
    are one document. Other columns are not read.
    """
    spark = documents.sparkSession
    templates = (spark.createDataFrame(TEMPLATES, "license string, sentence string")
                 .select("license", "sentence", _telling(_words(F.col("sentence"))).alias("named"),
                         _pairs(_words(F.col("sentence"))).alias("pairs"))
                 .select("license", "sentence", "named", F.size("pairs").alias("wanted"), F.explode("pairs").alias("pair")))
    sizes = templates.select(F.min("wanted"), F.max("wanted")).first()
    least, most = sizes[0] * likeness / (2 - likeness), sizes[1] * (2 - likeness) / likeness
    unwrapped = F.regexp_replace("text", r"(?<![.:!?\n])\n(?!\n)", " ")
    passages = F.array_distinct(F.concat(F.split("text", PASSAGE_END), F.split(unwrapped, PASSAGE_END)))
    # Exploding a list of one makes Spark work out its value once, not again for each use.
    bounded = (documents.select("doc_id", F.explode(passages).alias("passage"))
               .where(F.length("passage") > 2 * least)
               .select("doc_id", F.xxhash64("passage").alias("passage"),
                       F.explode(F.array(_words(F.col("passage")))).alias("words"))
               .where(F.size("words") > least)
               .select("doc_id", "passage", "words", F.explode(F.array(_pairs(F.col("words")))).alias("pairs"))
               .withColumn("size", F.size("pairs")).where(F.col("size").between(least, most)))
    shared = (bounded.select("doc_id", "passage", "size", "words", F.explode("pairs").alias("pair"))
              .join(F.broadcast(templates), "pair").where(_telling(F.col("words")) == F.col("named"))
              .where(F.col("size").between(F.col("wanted") * likeness / (2 - likeness),
                                           F.col("wanted") * (2 - likeness) / likeness)))
    dice = 2 * F.count_distinct("pair") / (F.col("size") + F.col("wanted"))
    found = (shared.groupBy("doc_id", "passage", "size", "license", "sentence", "wanted").agg(dice.alias("dice"))
             .where(F.col("dice") >= likeness)
             .groupBy("doc_id", "passage").agg(F.max(F.struct("dice", "license")).alias("best"))
             .groupBy("doc_id", F.col("best.license").alias("license"))
             .agg(F.max("best.dice").alias("dice"), F.count("*").alias("passages")))
    whole = F.max(F.col("license") == INCLUDES[0]).over(Window.partitionBy("doc_id"))
    return found.withColumn("whole", whole).where(~(F.col("whole") & (F.col("license") == INCLUDES[1]))).drop("whole")
