"""Finds licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in title, case, punctuation, line breaks, the copyright
line, numbering and British or American spelling. Once these are evened out, equal texts
have equal digests, and finding a licence is a hash join. A document is looked
up as a whole and line by line, since notices stand on a line of their own.
Built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that the common licence-matching guidelines treat as equal.
EQUIVALENT = {
    "licence": "license", "authorisation": "authorization", "authorised": "authorized", "favour": "favor",
    "acknowledgement": "acknowledgment", "organisation": "organization", "recognised": "recognized",
    "copyrightholder": "copyrightowner", "httpsunlicense": "httpunlicense",
}

# What may stand before a licence: its title, and who holds the copyright since when. Both end with their line, or
# where the licence begins on the same one. A line that merely starts with "copyright" is part of the text.
BODY = r"permission is hereby granted|permission to use|redistribution and use|this software is provided"
TITLE = (r"(?m)^[ \t]*+(?:the )?(?:mit|isc|expat|zlib|(?:new |simplified |modified )?bsd(?:[ -][234][ -]clause)?)(?: \w++)? licen[cs]e"
         rf"(?: \([^)\n]*+\))?[:.]?[ \t]*+(?=$|copyright|\(c\)|©|{BODY})")
HOLDER = (rf"(?:copyright[ \t:]*+(?:\(c\)|©|[12][0-9]{{3}})|(?m:^)[ \t]*+(?:\(c\)|©))"
          rf"(?:(?!{BODY})[^\n])*+")
RIGHTS = r"(?m)^[ \t]*+all rights reserved\.?"
NUMBERING = r"(?<![0-9.])[0-9][.)][ \t]++(?=[a-z])"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Short licences and usual notices, by SPDX identifier.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"""{_BSD_CONDITIONS}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

{_BSD_DISCLAIMER}"""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public at
large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
]


def canonical(text: Column) -> Column:
    """The letters and digits of ``text``, line by line, with everything evened
    out that copies of one licence differ in."""
    text = F.lower(text)
    for frame in (TITLE, HOLDER, RIGHTS, NUMBERING):
        text = F.regexp_replace(text, frame, "")
    text = F.regexp_replace(text, r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]++", "")
    return _spelled_alike(text)


def _spelled_alike(form: Column) -> Column:
    for written, same in EQUIVALENT.items():
        form = F.replace(form, F.lit(written), F.lit(same))
    return form


def _joined(form: Column) -> Column:
    """All lines as one; a line may have ended between two words that count as one."""
    return _spelled_alike(F.replace(form, F.lit("\n"), F.lit("")))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each licence found in a row of ``docs(doc_id, text)``:
    ``doc_id``, ``license``, ``whole_text`` (the document is nothing but that
    licence) and ``n_lines`` (lines that are its notice).

    ``known(license, text)`` defaults to :data:`KNOWN`; it is a list of licences
    and no larger than such a list can be (it is broadcast). NULL, empty and
    blank texts match nothing. Repeated ids count together.
    """
    spark = docs.sparkSession
    if known is None:
        known = spark.createDataFrame(KNOWN, "license string, text string")
    forms = known.select("license", _joined(canonical(F.col("text"))).alias("form")).where("form <> ''")
    listed = [(r.license, r.digest, r.n) for r in forms.select(
        "license", F.sha2("form", 256).alias("digest"), F.length("form").alias("n")).distinct().collect()]
    if not listed:
        listed = [(None, None, 0)]
    digests = spark.createDataFrame(listed, "license string, digest string, n int").select("license", "digest")
    # Only a text as long as some licence can be one, and only those are hashed.
    lengths = sorted({n for *_, n in listed})
    evened = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("form"))
    lines = F.transform(F.split("form", "\n"), lambda x: F.struct(x.alias("form"), F.lit(False).alias("whole")))
    whole = F.struct(_joined(F.col("form")).alias("form"), F.lit(True).alias("whole"))
    units = evened.select("doc_id", F.explode(F.filter(
        F.concat(lines, F.array(whole)), lambda u: F.length(u.form).isin(lengths))).alias("unit")).select("doc_id", "unit.*")
    found = (units.select("doc_id", "whole", F.sha2("form", 256).alias("digest"))
             .join(F.broadcast(digests), "digest"))
    return found.groupBy("doc_id", "license").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
