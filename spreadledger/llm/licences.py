"""Licences named or quoted in documents, by their sentences.

The text is normalised, and known licence sentences are looked for in it wherever they stand, so that
line breaks, comment marks and words around them don't matter. A document becomes the sequence of
their identifiers, in which ordered rules find the licences: a notice such as "Released under the MIT
License" is a rule of one sentence, a licence text a rule of several in a row. Everything is an
expression on the text column, so the scan needs no shuffle and no Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.tables import texts

#: Licences by the names that notices use, in lower case without punctuation between words.
NAMES = {
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache license v2", "apache-2.0", "apache 2.0 license", "apache 2.0", "apache2"],
    "MIT": ["mit license", "mit licence", "mit", "expat license"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "bsd-2-clause", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "bsd-3-clause", "new bsd license", "modified bsd license"],
    "ISC": ["isc license", "isc"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mozilla public license v. 2.0", "mozilla public license v2.0", "mpl 2.0", "mpl-2.0", "mpl v2.0"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license 2.0", "eclipse public license v. 2.0", "eclipse public license v2.0", "epl 2.0", "epl-2.0"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0", "cc0 1.0", "cc0-1.0", "creative commons zero"],
    "BSD-4-Clause": ["bsd 4-clause license", "4-clause bsd license", "bsd-4-clause", "original bsd license"],
    "MIT-0": ["mit-0", "mit-0 license", "mit no attribution", "mit no attribution license"],
    "BSL-1.0": ["boost software license version 1.0", "boost software license 1.0", "boost software license", "bsl-1.0"],
    "Zlib": ["zlib license", "zlib"],
    "OFL-1.1": ["sil open font license version 1.1", "sil open font license 1.1", "sil open font license", "ofl 1.1", "ofl-1.1"],
}

#: The Creative Commons licences: what their names add to "attribution", from version 4.0 on and before.
CREATIVE_COMMONS = {
    "by": ("", ""),
    "by-sa": ("-sharealike", "-sharealike"),
    "by-nd": ("-noderivatives", "-noderivs"),
    "by-nc": ("-noncommercial", "-noncommercial"),
    "by-nc-sa": ("-noncommercial-sharealike", "-noncommercial-sharealike"),
    "by-nc-nd": ("-noncommercial-noderivatives", "-noncommercial-noderivs"),
}
#: Their versions, with the word that follows the number.
CREATIVE_COMMONS_VERSIONS = {"2.0": "generic", "2.5": "generic", "3.0": "unported", "4.0": "international"}
for _short, _kinds in CREATIVE_COMMONS.items():
    for _version, _scope in CREATIVE_COMMONS_VERSIONS.items():
        _full = f"creative commons attribution{_kinds[_version < '4']} {_version}"
        NAMES[f"CC-{_short.upper()}-{_version}"] = [f"cc {_short} {_version}", f"cc-{_short}-{_version}"] + [
            f"{_full}{x}" for x in ("", " license", f" {_scope}", f" {_scope} license")
        ]

#: The GNU licences: short name, full name, version, and the date under the title of the full text.
GNU = [
    ("gpl", "gnu general public license", "2.0", "june 1991"),
    ("gpl", "gnu general public license", "3.0", "29 june 2007"),
    ("lgpl", "gnu lesser general public license", "2.1", "february 1999"),
    ("lgpl", "gnu lesser general public license", "3.0", "29 june 2007"),
    ("agpl", "gnu affero general public license", "3.0", "19 november 2007"),
]
for _short, _full, _version, _ in GNU:
    _numbers = {_version, _version.removesuffix(".0")}
    _names = [f"{_short}-{_version}-only", f"version {_version.removesuffix('.0')} of the {_full}"]
    for _name in (_short, f"gnu {_short}", _full, _full.removeprefix("gnu ")):
        _names += [f"{_name}{x}{n}" for n in _numbers for x in (" version ", " v", " v. ", "v", " ", "-")]
    NAMES[f"{_short.upper()}-{_version}"] = _names
    NAMES[f"{_short.upper()}-{_version}-or-later"] = [f"{_short}-{_version}-or-later"] + [
        f"{x}{later}" for x in _names[1:] for later in (" or later", " or any later version", " or at your option any later version")
    ]

#: Names that mean other things too; only punctuation, a line's end or these words may follow them.
SHORT_NAMES = {"mit", "isc", "zlib"}
AFTER_SHORT_NAME = r"(?=\n|$| (?:and|or|see|copyright|for|with)\b)"

#: What a notice says before the licence's name.
NOTICE = (
    r"(?:(?<!\bnot\s)(?<!\bnever\s)(?<!\bnot\sbe\s)(?:licensed|licenced|released|distributed|published|available|provided)\sunder"
    r"(?:\sthe)?(?:\sterms\sof)?(?:\sthe|\sa)?(?:\seither)?(?:\sof)?(?:\sthe)?"
    r"|(?<!\bnever\s)uses\s(?:the|an|a)(?=(?:\s\S+){1,9}?\slicen[sc]e(?!\S))|spdx-license-identifier)\s"
)

#: Sentences of licence texts, normalised as in ``normalised``.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorsement": "used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": "contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-header": "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license",
    "apache-notice": "licensed under the apache license version 2.0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v. 2.0",
    "unlicense-dedication": "this is free and unencumbered software released into the public domain",
    "apache-title": "apache license version 2.0 january 2004",
    "apache-grant": "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non-exclusive no-charge royalty-free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work and such derivative works in source or object form",
    "gpl-2-preamble": "the gnu general public license is intended to guarantee your freedom to share and change free software to make sure the software is free for all its users",
    "gpl-3-preamble": "the gnu general public license is a free copyleft license for software and other kinds of works",
    "lgpl-2.1-preamble": "this license the lesser general public license applies to some specially designated software packages typically libraries of the free software foundation and other authors who decide to use it",
    "lgpl-3-preamble": "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license supplemented by the additional permissions listed below",
    "agpl-3-preamble": "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community in the case of network server software",
    "mpl-title": "mozilla public license version 2.0 1 definitions",
    "mpl-contributor": "means each individual or legal entity that creates contributes to the creation of or owns covered software",
    "epl-title": "eclipse public license v 2.0 the accompanying program is provided under the terms of this eclipse public license",
    "cc0-title": "cc0 1.0 universal",
    "boost-title": "boost software license version 1.0 august 17th 2003",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "ofl-title": "sil open font license version 1.1 26 february 2007",
    "gnu-sample": "attach the following notices to the program",
    "gnu-library-sample": "attach the following notices to the library",
}

#: Licences by the known sentences that must follow one another, besides the one-sentence notices.
RULES = [
    ("MIT", ["mit-grant", "mit-keep-notice", "mit-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement", "bsd-as-is"]),
    ("MIT-0", ["mit-0-grant", "mit-as-is"]),
    ("BSL-1.0", ["boost-title"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("OFL-1.1", ["ofl-title"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice", "apache-compliance"]),
    ("Apache-2.0", ["apache-header"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense-dedication"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-grant"]),
    ("GPL-2.0", ["gpl-2-preamble"]),
    ("GPL-3.0", ["gpl-3-preamble"]),
    ("LGPL-2.1", ["lgpl-2.1-preamble"]),
    ("LGPL-3.0", ["lgpl-3-preamble"]),
    ("AGPL-3.0", ["agpl-3-preamble"]),
    ("MPL-2.0", ["mpl-title"]),
    ("MPL-2.0", ["mpl-contributor"]),
    ("EPL-2.0", ["epl-title"]),
    ("CC0-1.0", ["cc0-title"]),
]
for _short, _kinds in CREATIVE_COMMONS.items():
    for _version, _scope in CREATIVE_COMMONS_VERSIONS.items():
        _kind, _id = f"attribution{_kinds[_version < '4']} {_version}", f"cc-{_short}-{_version}-title"
        SENTENCES[_id] = f"creative commons {_kind} {_scope} public license" if _version >= "4" else f"creative commons legal code {_kind}"
        RULES.append((f"CC-{_short.upper()}-{_version}", [_id]))
for _short, _full, _version, _date in GNU:
    _number, _published = _version.removesuffix(".0"), "as published by the free software foundation"
    _id, _licence = f"{_short}-{_number}", f"{_short.upper()}-{_version}"
    SENTENCES |= {
        f"{_id}-title": f"{_full} version {_number} {_date}",
        f"{_id}-only": f"{_full} {_published} version {_number} of the license",
        f"{_id}-only-version": f"{_full} version {_number} {_published}",
        f"{_id}-later": f"{_full} {_published} either version {_number} of the license or at your option any later version",
    }
    RULES += [(_licence, [f"{_id}-{x}"]) for x in ("title", "only", "only-version")] + [(f"{_licence}-or-later", [f"{_id}-later"])]
#: Mentions of other licences in the full texts, which say nothing about the document.
ASIDES = r"with\sa\swork\slicensed\sunder\sversion\s3\sof\sthe\sgnu\s(?:affero\s)?general\spublic\slicense"
#: The full GNU texts end with a sample header for programs; as the next known sentence, it doesn't count.
SAMPLE_HEADER = r" gnu-(?:library-)?sample [al]?gpl-[0-9.]+-later(?= )"
#: Every known sentence has one of these words; a text without them isn't searched.
MARKS = r"(?i)licen[sc]e|permission|redistribut|copyright|warrant|unencumbered|\bunder\b|covered software|cc0|creative commons|following notices|advertising materials"

KNOWN = {sentence: name for name, sentence in SENTENCES.items()} | {
    f"licensed under {name}": f"notice:{licence}" for licence, names in NAMES.items() for name in names
}
ORDERED_RULES = [(f"notice:{licence}", licence) for licence in NAMES] + [(" ".join(ids), licence) for licence, ids in RULES]


def _any_of(phrases: Iterable[str]) -> str:
    """A pattern for whole phrases in normalised text, the longest first."""
    found = [
        re.sub(r"([.-])", r"\\\1", x).replace(" ", r"\s") + (AFTER_SHORT_NAME if x in SHORT_NAMES else "")
        for x in sorted(phrases, key=len, reverse=True)
    ]
    return rf"(?<!\S)(?:{'|'.join(found)})(?!\S)"


NAME = _any_of(name for names in NAMES.values() for name in names)
#: An aside, a known sentence, or a notice with one or more names.
SENTENCE = "|".join(
    [
        ASIDES,
        _any_of(SENTENCES.values()),
        rf"(?<!\S){NOTICE}{NAME}(?:\s(?:and|or)(?:\sthe)?\s{NAME})*",
    ]
)


def licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, licences, sentence_ids``.

    ``sentence_ids`` are the known licence sentences in text order, ``licences`` the sorted names
    (SPDX identifiers) that the rules find in them. Sentences may be wrapped over lines and have other
    words around them. Both arrays are empty for texts without any, empty texts and NULL.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.when(text.rlike(MARKS), _sentence_ids(text)).otherwise(F.array().cast("array<string>"))
    return (
        texts(docs, id_column, text_column)
        .select("doc_id", found.alias("sentence_ids"))
        # The lambda's argument is computed once, also where a filter on the licences copies the expression.
        .select("doc_id", F.transform(F.array("sentence_ids"), _licences_of).getItem(0).alias("licences"), "sentence_ids")
    )


def _licences_of(sentence_ids: Column) -> Column:
    sequence = F.regexp_replace(F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" ")), SAMPLE_HEADER, "")
    names = [F.when(sequence.contains(f" {ids} "), F.lit(licence)) for ids, licence in ORDERED_RULES]
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    return F.when(F.size(sentence_ids) > 0, found).otherwise(F.array().cast("array<string>"))


def normalised(text: Column) -> Column:
    """Lower case; a space between words, or a line feed where there is more than spaces."""
    plain = F.regexp_replace(F.lower(text), r"(?<![\p{L}\p{N}])[.-]|[.-](?![\p{L}\p{N}])", "\n")
    plain = F.regexp_replace(F.regexp_replace(plain, " {2,}", " "), r"[^\p{L}\p{N} .-]+", "\n")
    return F.regexp_replace(plain, r" ?\n[ \n]*", "\n")


def _sentence_ids(text: Column) -> Column:
    ids = F.create_map(*(F.lit(x) for pair in KNOWN.items() for x in pair))

    def identified(sentence: Column) -> Column:
        plain = F.translate(sentence, "\n", " ")
        names = F.transform(F.regexp_extract_all(plain, F.lit(NAME), F.lit(0)), lambda x: F.element_at(ids, F.concat(F.lit("licensed under "), x)))
        none = F.array().cast("array<string>")
        known = F.when(plain.isin(list(SENTENCES.values())), F.array(F.element_at(ids, plain))).otherwise(names)
        return F.when(sentence.rlike(f"^(?:{ASIDES})"), none).otherwise(known)

    return F.flatten(F.transform(F.regexp_extract_all(normalised(text), F.lit(SENTENCE), F.lit(0)), identified))
