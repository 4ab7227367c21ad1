"""Licence texts found by digests of their canonical form.

A text and each of its lines are normalised: lower case, titles, list marks and
lines that state a copyright removed, equivalent spellings unified, and everything
but letters and digits dropped.  The digests are then hash-joined to those of known licences,
made by the same rules, so a match is always a match of an entire text or line.

Defined results: null, empty and symbol-only texts match nothing; repeated rows
are reported each; several licences with one canonical form are all reported;
empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings with one meaning: found, put in its place.
SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("sub-license", "sublicense"), ("http:", "https:"),
             ("non-commercial", "noncommercial"), ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"), ("copyright holders", "copyright holder")]

# What common licence files have or lack without a change of meaning: a copyright line, "all rights
# reserved", a title such as "The MIT License (MIT)" or "BSD 3-Clause License", and marks of list items.
UNSAID = (r"(?m)^\W*(copyright\b(?! (notice|holder|owner))|\(c\)|©)[^\n]*$|^\W*all rights reserved\W*$"
          r"|^\W*(the )?((mit|expat|isc|new|revised|modified|simplified|bsd|[23]-clause) )+licen[sc]e\W*(\([^()\n]*\)\W*)?$"
          r"|^\s*([0-9]{1,2}\.|\([a-z0-9]\)|[*-])\s")

# Name and wording of common licence notices and short licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]

# The wording that the two- and three-clause BSD licences share, and the third clause.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

"""
NOTICES += [("BSD-2-Clause", BSD.replace("{third}", "")), ("BSD-3-Clause", BSD.replace("{third}", THIRD_CLAUSE))]

# SHA-256 of the canonical form of long licences: the whole text, and the terms alone where advice on their use follows.
LONG_LICENCES = [
    ("Apache-2.0", "919a4128989408c1e019200676eff9dd793aa8094c65c3f878500b84d0fc817e"),
    ("Apache-2.0", "412a1cf81ff3891443473909e9921e2b875ad2c3ec85850b4deecedc15e79bb1"),
    ("GPL-2.0", "b6d8df1ba04e62a7b5c83a0b9211bf1e13c25dafffb396ed560451872392a2a4"),
    ("GPL-2.0", "e7d5c1a43072fafe57b082920742196ca352780444974eed22c9ae3bb1c6c2ea"),
    ("GPL-3.0", "ec90bc1b8b136081cb8b2ce223c91d8c166c30cf145fe9ad45e9c0f168eb0680"),
    ("GPL-3.0", "39deba092279daed856208274e56a66c5693b576ca2f1e39231a71e21d34b4c1"),
    ("LGPL-2.1", "aa6e4b226a15a5a545923af79eec3cd4b41fb3fc79565c765e2e1490838d18f9"),
    ("LGPL-2.1", "c70fb461c7f27f09e96485b300e8072e4900fcca5b78e83e474d92442a101353"),
    ("LGPL-3.0", "b6d9b0ec504fd393e46426c3b0d219dcbce436529af5feb6d709c5880da71c8c"),
    ("MPL-2.0", "7c26a399b6e771314c18c23a2a8413904d64d0cc8dbbdc22884331f1be2af2fa"),
    ("CC0-1.0", "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"),
]


def canonical(text: Column) -> Column:
    """The text's letters and digits after normalising; empty if nothing is left."""
    text = F.regexp_replace(F.lower(text), UNSAID, "")
    for found, put in SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(put))
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def digests_of(licences: DataFrame) -> DataFrame:
    """(licence, digest) of a catalogue of (licence, text)."""
    return (licences.select("licence", canonical(F.col("text")).alias("form")).filter("form <> ''")
            .select("licence", F.sha2("form", 256).alias("digest")).distinct())


def known_licences(spark) -> DataFrame:
    """(licence, digest) of common notices and licences; add those of a catalogue of your own by ``digests_of``."""
    return digests_of(spark.createDataFrame(NOTICES, "licence string, text string")).unionByName(
        spark.createDataFrame(LONG_LICENCES, "licence string, digest string"))


def find_licences(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """doc_id, licence, scope (document or line) and how many such lines the document has.

    ``digests`` (licence, digest) is a catalogue; Spark broadcasts it when it is small.
    """
    whole = documents.select("doc_id", F.lit("document").alias("scope"), F.col("text").alias("unit"))
    lines = documents.filter(F.instr("text", "\n") > 0).select("doc_id", F.lit("line"), F.explode(F.split("text", "\n")))
    forms = whole.union(lines).select("doc_id", "scope", canonical(F.col("unit")).alias("form")).filter("form <> ''")
    return (forms.select("doc_id", "scope", F.sha2("form", 256).alias("digest")).join(digests, "digest")
            .groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("n")))
