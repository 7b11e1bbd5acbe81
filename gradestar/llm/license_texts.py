"""Built-in licence texts and notices for the default catalogue, keyed by SPDX identifier."""

from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Published licence texts and standard file headers, without their copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_FAMILY = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC = _ISC_FAMILY.format(
    condition=", provided that the above copyright notice and this permission notice appear in all copies"
)
ZERO_BSD = _ISC_FAMILY.format(condition="")

_BSD_FAMILY = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_CLAUSE = _BSD_FAMILY.format(third_clause="")
BSD_3_CLAUSE = _BSD_FAMILY.format(third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""")

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

# The parts of a one-sentence notice: "<subject> <verb> under <article> <name>".
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_VERBS = ("licensed", "released", "distributed", "available")
# "a" is excluded because "a GPL" would match "AGPL" once whitespace is stripped.
_ARTICLES = ("", "the", "the terms of the")

# Licence families as (SPDX identifier prefix, aliases, versions).
_VERSIONED_LICENSES = (
    ("Apache", ("Apache", "Apache License"), ("2.0",)),
    ("GPL", ("GPL", "GNU GPL", "GNU General Public License"), ("2.0", "3.0")),
    ("LGPL", ("LGPL", "GNU LGPL", "GNU Lesser General Public License"), ("2.1", "3.0")),
    ("AGPL", ("AGPL", "GNU AGPL", "GNU Affero General Public License"), ("3.0",)),
    ("MPL", ("MPL", "Mozilla Public License"), ("2.0",)),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def get_license_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for full texts, their common title variants and distinctive grant clauses."""
    text_and_titles_by_id = {
        "MIT": (MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
        "ISC": (ISC, "ISC License"),
        "0BSD": (ZERO_BSD, "BSD Zero Clause License"),
        "BSD-2-Clause": (BSD_2_CLAUSE, "BSD 2-Clause License"),
        "BSD-3-Clause": (BSD_3_CLAUSE, "BSD 3-Clause License"),
        "Apache-2.0": (APACHE_HEADER,),
        "MPL-2.0": (MPL_HEADER,),
    }
    texts = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for license_id, (text, *titles) in text_and_titles_by_id.items():
        headers = product(("", *titles), ("", "All rights reserved."))
        texts += [(license_id, "\n".join([*header, text])) for header in headers]
        if not license_id.startswith("BSD"):
            texts.append((license_id, text.split("\n\n")[0]))
    for family, names, versions in _VERSIONED_LICENSES:
        if names[-1].startswith("GNU"):
            for version in versions:
                grant = _GNU_GRANT.format(
                    name=names[-1].removeprefix("GNU "),
                    version=version.removesuffix(".0"),
                )
                texts.append((f"{family}-{version}-or-later", grant))
    return texts


def get_notice_prefixes() -> list[str]:
    return [
        f"{subject} {verb} under {article} "
        for subject, verb, article in product(_SUBJECTS, _VERBS, _ARTICLES)
    ]


def get_license_aliases() -> list[tuple[str, str]]:
    """Return ``(license_id, alias)`` pairs for the licence names used in notices."""
    aliases = []
    for license_id in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Unlicense",
        "CC0-1.0",
    ):
        aliases += [(license_id, license_id), (license_id, f"{license_id} License")]
    for family, names, versions in _VERSIONED_LICENSES:
        for name, version_prefix, version in product(
            names, ("", "v", "version"), versions
        ):
            version_numbers = sorted({version, version.removesuffix(".0")})
            aliases += [
                (f"{family}-{version}", f"{name} {version_prefix} {number}")
                for number in version_numbers
            ]
        aliases += [
            (f"{family}-{version}", f"{family} {version} License")
            for version in versions
        ]
    for terms, version in product(_CREATIVE_COMMONS, ("3.0", "4.0")):
        full_name = "Creative Commons " + "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for names in product(
            ("", "a"),
            (f"CC {terms}", full_name),
            [version],
            ("", "License", "International License"),
        ):
            aliases.append((f"CC-{terms}-{version}", " ".join(names)))
    return aliases
