"""Recognise licences by their sentences.

A text is cut into sentences; each normalised sentence that is a known licence sentence
becomes its identifier.  A licence is recognised when its rule, an ordered list of
identifiers, occurs in the document's identifier sequence (other identifiers may lie
between).  Row-local column expressions only: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, require

#: Normalised sentence (lower case, single spaces, no closing punctuation) -> identifier.
#: A semicolon ends a sentence.
SENTENCES = {
    "released under the mit license": "mit_ref",
    "licensed under the mit license": "mit_ref",
    "this project is licensed under the mit license": "mit_ref",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"software\"), to deal in the software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "software, and to permit persons to whom the software is furnished to do so, subject to the following "
    "conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit_notice",
    "licensed under the apache license, version 2.0": "apache2_ref",
    "licensed under the apache license, version 2.0 (the \"license\")": "apache2_header",
    "you may not use this file except in compliance with the license": "apache2_comply",
    "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0": "apache2_copy",
    "this work is licensed under the gnu general public license, version 3": "gpl3_ref",
    "licensed under the gnu general public license, version 3": "gpl3_ref",
    "licensed under the gnu general public license, version 2": "gpl2_ref",
    "this program is free software: you can redistribute it and/or modify it under the terms of the gnu general "
    "public license as published by the free software foundation, either version 3 of the license, or (at your "
    "option) any later version": "gpl3_grant",
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the "
    "free software foundation": "gpl_grant",
    "either version 2 of the license, or (at your option) any later version": "gpl2_version",
    "either version 3 of the license, or (at your option) any later version": "gpl3_version",
    "this program is distributed in the hope that it will be useful, but without any warranty": "gpl_warranty",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution": "bsd_binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd_endorse",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd_advertise",
    "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by "
    "the free software foundation": "lgpl_grant",
    "either version 2.1 of the license, or (at your option) any later version": "lgpl21_version",
    "this library is free software: you can redistribute it and/or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation, either version 3 of the license, or (at your "
    "option) any later version": "lgpl3_grant",
    "this program is free software: you can redistribute it and/or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation, either version 3 of the license, or (at your "
    "option) any later version": "lgpl3_grant",
    "this library is distributed in the hope that it will be useful, but without any warranty": "gpl_warranty",
    "this program is free software: you can redistribute it and/or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation, either version 3 of the license, or (at your "
    "option) any later version": "agpl3_grant",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc_grant",
    "permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc_grant",
    "this source code form is subject to the terms of the mozilla public license, v. 2.0": "mpl2_ref",
    "licensed under cc by 4.0": "cc_by_ref",
    "licensed under cc by-sa 4.0": "cc_by_sa_ref",
    "licensed under cc by-nc 4.0": "cc_by_nc_ref",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc_by_ref",
    "this is free and unencumbered software released into the public domain": "unlicense_ref",
    "all rights reserved": "all_rights_reserved",
}
#: Licence -> identifiers that must occur in this order; others may lie between.
RULES = (
    ("MIT", ("mit_ref",)), ("MIT", ("mit_grant", "mit_notice")), ("ISC", ("isc_grant",)),
    ("Apache-2.0", ("apache2_ref",)), ("Apache-2.0", ("apache2_header", "apache2_comply")),
    ("GPL-3.0", ("gpl3_ref",)), ("GPL-3.0", ("gpl3_grant", "gpl_warranty")),
    ("GPL-3.0", ("gpl_grant", "gpl3_version", "gpl_warranty")),
    ("GPL-2.0", ("gpl2_ref",)), ("GPL-2.0", ("gpl_grant", "gpl2_version", "gpl_warranty")),
    ("LGPL-2.1", ("lgpl_grant", "lgpl21_version", "gpl_warranty")), ("LGPL-3.0", ("lgpl3_grant", "gpl_warranty")),
    ("AGPL-3.0", ("agpl3_grant", "gpl_warranty")), ("MPL-2.0", ("mpl2_ref",)),
    ("CC-BY-4.0", ("cc_by_ref",)), ("CC-BY-SA-4.0", ("cc_by_sa_ref",)), ("CC-BY-NC-4.0", ("cc_by_nc_ref",)),
    ("Unlicense", ("unlicense_ref",)),
)
#: The BSD licences begin alike; what comes next of these, before another grant, tells them apart.
BSD_START = ("bsd_grant", "bsd_source", "bsd_binary")
BSD_NEXT = {"BSD-2-Clause": None, "BSD-3-Clause": "bsd_endorse", "BSD-4-Clause": "bsd_advertise"}
#: Reported only where no licence is found: most licence notices hold this sentence too.
RESERVED = ("all-rights-reserved", "all_rights_reserved")
#: One letter for every identifier, so that a document's identifiers are matched as a word.
LETTERS = {name: chr(0x100 + i) for i, name in enumerate(dict.fromkeys(SENTENCES.values()))}
#: Every known sentence holds one of these, so a text without any has no licence sentence.
ANCHORS = ("licens", "permission", "copyright", "redistribut", "warranty", "public domain", "rights reserved",
           "advertising materials")


def _normalised(sentence: Column) -> Column:
    one_line = F.regexp_replace(F.lower(sentence), r"\s+", " ")
    # Comment marks and list numbers before it, closing punctuation after it.
    bare = F.regexp_replace(one_line, r"^[\s/*#;\-]*(?:\(?[0-9a-z][.)] )?|[\s.:;,*/]+$", "")
    # The third BSD clause mostly names the holder.
    return F.regexp_replace(bare, r"^neither the name of .{1,200}? nor the names of (?:its|their|any) contributors",
                            "neither the name of the copyright holder nor the names of its contributors")


def _uncommented(text: Column) -> Column:
    """Without the comment marks at both ends of every line."""
    return F.regexp_replace(text, r"(?m)^[ \t]*(?:<!--|[/*#;%!>|\-]+)[ \t]*|[ \t]*(?:\*+/|-->|[ \t][*#|]+)[ \t\r]*$", "")


def _sentences(text: Column) -> Column:
    """Sentences by closing mark, of single lines where every line closes, else of paragraphs."""
    item = r"(?:\(?(?:[0-9]{1,2}|[a-z])[.)]|[*•\-])\s+"
    return F.split(text, rf"(?<=[.:;])\s+(?=(?:{item})?[\p{{Lu}}(\"])|(?<=;)\s+|\n\s*\n")


def _in_order(rule: tuple[str, ...]) -> str:
    """Pattern for identifiers in order.  It never goes back, so its time grows with the text only."""
    return "^" + "".join(f"[^{LETTERS[name]}]*+{LETTERS[name]}" for name in rule)


def _patterns() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for licence, rule in RULES:
        found.setdefault(licence, []).append(_in_order(rule))
    grant, source, binary = (LETTERS[name] for name in BSD_START)
    tells = "".join(LETTERS[name] for name in BSD_NEXT.values() if name)
    for licence, name in BSD_NEXT.items():
        then = LETTERS[name] if name else f"(?:{grant}|$)"
        found[licence] = [f"{grant}[^{grant}{source}]*+{source}[^{grant}{binary}]*+{binary}[^{grant}{tells}]*+{then}"]
    return found


def recognise_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document; one result row per input row.

    Returns ``doc_id``, ``sentence_ids`` (known sentences in order), ``licences`` (sorted,
    each once) and ``unknown_terms``: the text speaks of a licence, but no rule matched.
    A sentence may be wrapped over lines or stand on a line of its own after unclosed
    text; both readings are matched.  NULL and empty texts have no licence.  Other
    columns are not read, so their names cannot clash.
    """
    require(docs, [doc_id, text])
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    anchored = F.lit(False)
    for a in ANCHORS:
        anchored = anchored | low.contains(a)
    known = F.create_map(*[F.lit(x) for kv in SENTENCES.items() for x in kv])
    x = docs.select(F.col(doc_id).alias("doc_id"), F.when(anchored, _uncommented(F.col(text))).alias("_t"))

    def ids(units: Column) -> Column:
        held = F.filter(units, lambda s: _any(F.lower(s)))
        return F.array_compact(F.transform(held, lambda s: F.try_element_at(known, _normalised(s))))

    def _any(s: Column) -> Column:
        found = F.lit(False)
        for a in ANCHORS:
            found = found | s.contains(a)
        return found

    x = x.withColumn("_lines", F.when(F.col("_t").isNotNull(), ids(F.flatten(
        F.transform(F.split("_t", "\n"), _sentences)))))
    x = x.withColumn("_wrapped", F.when(F.col("_t").isNotNull(), ids(_sentences(F.col("_t")))))
    letters = F.create_map(*[F.lit(x) for kv in LETTERS.items() for x in kv])
    x = x.withColumns({f"{c}_word": F.array_join(F.transform(c, lambda s: F.try_element_at(letters, s)), "")
                       for c in ("_lines", "_wrapped")})

    def hit(patterns: list[str]) -> Column:
        found = F.lit(False)
        for p in patterns:
            found = found | F.col("_lines_word").rlike(p) | F.col("_wrapped_word").rlike(p)
        return found

    licences = F.array_sort(F.array_compact(F.array(*[F.when(hit(p), F.lit(n)) for n, p in _patterns().items()])))
    reserved = F.array_contains("_lines", RESERVED[1]) | F.array_contains("_wrapped", RESERVED[1])
    none = F.array().cast("array<string>")
    x = x.withColumn("licences", F.when(F.col("_t").isNotNull(), licences).otherwise(none))
    x = x.withColumn("licences", F.when((F.size("licences") == 0) & reserved, F.array(F.lit(RESERVED[0])))
                     .otherwise(F.col("licences")))
    longer = F.when(F.size("_lines") >= F.size("_wrapped"), F.col("_lines")).otherwise(F.col("_wrapped"))
    return x.select("doc_id", F.coalesce(longer, none).alias("sentence_ids"), "licences",
                    (F.col("_t").isNotNull() & (F.size("licences") == 0)).alias("unknown_terms"))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences recognised in every document of the folder."""
    return recognise_licences(documents(spark, sf_dir))
