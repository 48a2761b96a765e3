"""Finds licence texts and notices by a digest of their canonical form.

Texts that differ only in case, punctuation, copyright lines or spelling variants share one
canonical form, so a hash join of digests finds all of them, however long the licence is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.llm.components import stored

#: Spellings that mean the same in licences.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("organisation", "organization"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("sub license", "sublicense"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"),
    ("http", "https"),
)

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_AUTHOR_DISCLAIMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

{_NO_WARRANTY}"""
_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""

#: Licence and text; the notices are lines by which works name their licence.
KNOWN_TEXTS = (
    ("MIT", _MIT),
    ("MIT", f"MIT License\n\n{_MIT}"),
    ("MIT", f"The MIT License\n\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT}"),
    (
        "ISC",
        f"{_PERMISSION}, provided that the above copyright notice and this permission notice "
        f"appear in all copies.\n\n{_AUTHOR_DISCLAIMS}",
    ),
    ("0BSD", f"{_PERMISSION}.\n\n{_AUTHOR_DISCLAIMS}"),
)
#: Licence, name in a notice, and versions that notices add to the name.
NAMED = (
    ("MIT", "MIT License", ("",)),
    ("Apache", "Apache License", ("2.0",)),
    ("GPL", "GNU General Public License", ("2", "2.0", "3", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3", "3.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("CC-BY", "CC BY", ("3.0", "4.0")),
    ("CC-BY-SA", "CC BY-SA", ("3.0", "4.0")),
    ("CC-BY-NC", "CC BY-NC", ("3.0", "4.0")),
    ("CC-BY-ND", "CC BY-ND", ("3.0", "4.0")),
)
NOTICES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
)


#: Everything but letters and digits, in lower-case text.
PUNCTUATION = r"[\x00-/:-`{-¿‐-⁯]+"


#: Digests of whole licence texts as `find_licenses` makes them, with the characters digested.
WHOLE_TEXTS = (
    ("Apache-2.0", "129294488cadbe2acee6d28d177d42a3acc4e0cfb69893738a3ca4965b35cdf9", 9922),
    ("Artistic-1.0-Perl", "bc4d0c00d493021b9f3b1041689fa28b4bf980cf2e37601f7cb475a7265e3b93", 5823),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651", 1361),
    ("CC0-1.0", "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e", 6691),
    ("GFDL-1.2", "bd8e32052e49e6b79fccbdd5dc03f7d40e45a8e895e3ecb79394b97961ffb127", 19582),
    ("GFDL-1.3", "e7579a53c7b8214f091590d94bfe39deb978a080895ca5506448b8baf4f77985", 22012),
    ("GPL-1.0", "37f380f152339f34a15db620545eb53f0b5c7d9e6a9542aa09ed0d22f186920f", 11762),
    ("GPL-2.0", "ae2be2aaa68f5e52ef402874fc8c7c691879b445cb12e49d84f88168cc2d7dd6", 17113),
    ("GPL-3.0", "42de4913c0ec220db6e274a84efcdc7a52715762d22943334032232048072bc1", 33398),
    ("LGPL-2.0", "bea988245c65edbddad6f43ff12ca2472c232324e916d42648b90eac944d833e", 24126),
    ("LGPL-2.1", "ed875dac9045cba09a17867210991f3a4a82f80b82096b054560a3a8dae9d692", 25213),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be", 7104),
    ("MPL-1.1", "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986", 22448),
    ("MPL-2.0", "9eab7902f21bef0326dee4ed0cae1402c781cbf1f8e3dbeed6fbe176d641bb13", 14342),
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Licence and text of every known licence and notice."""
    notices = [
        (f"{license}-{version}" if version else license, notice.format(name + mark + version))
        for license, name, versions in NAMED
        for version in versions
        for mark in ((" ", ", version ") if version else ("",))
        for notice in NOTICES
    ]
    return spark.createDataFrame([*KNOWN_TEXTS, *notices], "license string, text string")


def _words(line: Column) -> Column:
    """The line's words in lower case, without punctuation; none if it is a copyright line.

    Such a line starts with the sign, or with the word or "(c)" and names a year.
    """
    copyright_line = r"^[\s#/*;-]*((copyright\s*)?©|copyright\s*\(c\)|(copyright|\(c\)).*\b(19|20)\d\d\b)"
    words = F.trim(F.regexp_replace(F.lower(line), PUNCTUATION, " "))
    return F.when(F.lower(F.left(line, F.lit(120))).rlike(copyright_line), "").otherwise(
        F.trim(F.replace(words, F.lit("all rights reserved"), F.lit("")))
    )


def _one_spelling(words: Column) -> Column:
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for written, meant in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(f" {written} "), F.lit(f" {meant} "))
    return F.trim(words)


def _text_and_lines(text: Column) -> Column:
    """Words of the whole text, then of each of its lines."""
    lines = F.transform(F.split(text, r"\r\n|\n|\r"), _words)
    whole = F.transform(
        F.array(lines),  # so that the lines are made once
        lambda all_lines: F.concat(
            F.array(F.array_join(F.filter(all_lines, lambda line: line != ""), " ")), all_lines
        ),
    )
    return F.flatten(whole)


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences that documents are or name: doc_id, license and line, a row for each.

    Line 0 stands for the whole document, the others are counted from 1. `known` has license and
    text, by default `known_licenses`, and must be small enough to broadcast, which Spark decides
    by its size. Null texts, and texts without letters or digits, match nothing; repeated rows each
    give their matches; an empty table gives no rows; columns other than doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    texts = known if known is not None else known_licenses(spark)
    digests = (
        texts.select("license", _one_spelling(_text_and_lines(F.col("text"))[0]).alias("text"))
        .where("text <> ''")
        .select("license", F.sha2("text", 256).alias("digest"), F.length("text").alias("size"))
    )
    if known is None:
        digests = digests.union(spark.createDataFrame(list(WHOLE_TEXTS), "license string, digest string, size int"))
    # Written first, so that Spark knows its size and broadcasts it if it is small.
    digests = stored(
        digests.groupBy("digest").agg(F.min("license").alias("license"), F.max("size").alias("size")), "digests"
    )
    longest = digests.agg(F.max("size")).first()[0] or 0
    return (
        docs.select("doc_id", F.posexplode(_text_and_lines(F.col("text"))).alias("line", "text"))
        # No spelling is half as long as another, so longer texts can't match.
        .where(F.length("text").between(1, 2 * longest))
        .join(digests, F.sha2(_one_spelling(F.col("text")), 256) == F.col("digest"))
        .select("doc_id", "license", F.col("line").cast("long").alias("line"))
    )
