"""Licence scan: canonical texts looked up by digest.

Texts are brought to a canonical form: lower case, copyright lines and a leading title dropped, punctuation and white
space reduced to single spaces, equivalent spellings unified, years and version marks plain.  The
digest of a whole canonical text is then joined with the digests of known licence texts and notices.
A document is looked up as a whole, and so is each of its lines, since a notice is often a line of
its own.  Only built-in column functions are used.

Null and empty texts match nothing.  A notice found several times in a document is counted.
Repeated rows are all reported.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public licence notices and short licences: identifier and text.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
)

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
KNOWN += (("BSD-2-Clause", _BSD_START + _BSD_END), ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END))
#: Long licences are files named by their identifiers.
KNOWN += tuple((path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licences").glob("*.txt")))

#: First lines that only name the licence, in plain form.
TITLE = (
    r"^(the )?(mit|isc|(new |simplified |modified )?bsd( [23] clause)?|apache|mozilla public|gnu (lesser |affero )?general public) "
    r"licen[sc]e( mit| isc)?( version)?[ \d]*$"
)

#: Equivalent spellings in plain text, each pattern (from the start of a word) with what it becomes.
SPELLINGS = (
    (r"licence", "license"),
    (r"sublicence", "sublicense"),
    (r"version |v ?(?=\d)", ""),
    (r"creative commons attribution\b", "cc by"),
    (r"non ?commercial\b", "nc"),
    (r"share ?alike\b", "sa"),
    (r"and or\b", "or"),
)

#: Lines that name a copyright holder.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(copyright\b(?! (?:notice|holder|owner|law|licen[cs]e))|\(c\)|©)[^\n]*$"


def plain_lines(text: Column) -> Column:
    """The lines of a text that have words: lower case, single spaces, no punctuation, no copyright lines."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def whole_text(lines: Column) -> Column:
    """Plain lines as one text, without a leading title if more follows."""
    titled = (F.size(lines) > 1) & F.get(lines, F.lit(0)).rlike(TITLE)
    return F.array_join(F.when(titled, F.slice(lines, F.lit(2), F.size(lines))).otherwise(lines), " ")


def digest(plain: Column) -> Column:
    """The digest of a plain text after its spellings are unified; most texts have none to unify."""
    any_spelling = "|".join(pattern for pattern, _ in SPELLINGS)
    unified = reduce(lambda so_far, x: F.regexp_replace(so_far, rf"\b(?:{x[0]})", x[1]), SPELLINGS, plain)
    return F.sha2(F.when(plain.rlike(rf"\b(?:{any_spelling})"), unified).otherwise(plain), 256)


def known_licences(like: DataFrame, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """``licence`` and ``digest`` of each known text."""
    rows = like.sparkSession.createDataFrame(list(texts), "licence string, known string")
    plain = rows.select("licence", whole_text(plain_lines(F.col("known"))).alias("plain"))
    return plain.select("licence", digest(F.col("plain")).alias("digest")).dropDuplicates(["digest"])


def licences(docs: DataFrame, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """One row per document and licence found: ``whole`` tells that the document is nothing else."""
    # The table of known texts is written in this module, so its size is fixed.
    known = F.broadcast(known_licences(docs, texts))
    rows = docs.where("text is not null").select("doc_id", "source", F.contains("text", F.lit("\n")).alias("has_lines"), plain_lines(F.col("text")).alias("lines"))
    part = lambda whole, text: F.struct(F.lit(whole).alias("whole"), text.alias("plain"))
    whole = F.array(part(True, whole_text(F.col("lines"))))
    parts = F.when(F.col("has_lines"), F.concat(whole, F.transform("lines", lambda line: part(False, line)))).otherwise(whole)
    found = rows.select("doc_id", "source", F.explode(parts).alias("at")).select("doc_id", "source", "at.whole", digest(F.col("at.plain")).alias("digest"))
    return found.join(known, "digest").select("doc_id", "licence", "whole", "digest")
