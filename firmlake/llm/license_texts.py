"""Built-in licence templates: short licences, titles, headers, notices and SPDX tags."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that declares a licence, identified by its SPDX identifier where one exists.

    ``names`` holds the required phrases that identify the licence and its version. A passage that
    is missing any of them does not match, regardless of how much of the other text it contains.
    """

    license: str
    category: str
    text: str
    names: tuple[str, ...] = ()


# Licences by category, each mapped to the names used for it in notices.
_LICENSE_NAMES = {
    "permissive": {
        "MIT": ["the MIT License"],
        "ISC": ["the ISC License"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
        "CC-BY-4.0": [
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ],
    },
    "public-domain": {"CC0-1.0": ["CC0 1.0"], "Unlicense": ["the Unlicense"]},
    "copyleft": {
        "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
        "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
        "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
        "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
        "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0"],
        "CC-BY-SA-4.0": [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    },
    "restricted": {
        "CC-BY-NC-4.0": [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
        "CC-BY-ND-4.0": [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
        "CC-BY-NC-SA-4.0": [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
        "CC-BY-NC-ND-4.0": [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ],
        "All-Rights-Reserved": [],
    },
}

_DECLARATION_PREFIXES = ("Licensed", "Released", "Distributed", "This work is licensed")
_DECLARATION_CONNECTORS = ("under", "under the terms of")

# Opening titles from the full texts of the longer licences.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-2.0": "Mozilla Public License Version 2.0. 1. Definitions",
}

# Published licence texts and their standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {0} Public License as published by the Free Software Foundation, either version {1}
of the License, or (at your option) any later version. This program is distributed in the hope that
it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the
terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free
Software Foundation"""

_CC0_PURPOSE = """The laws of most jurisdictions throughout the world automatically confer exclusive
Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all,
an "owner") of an original work of authorship and/or a database (each, a "Work")."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_header(
    variant: str, version: str, work_type: str = "program"
) -> tuple[str, ...]:
    text = _GNU_HEADER.format(variant, version).replace("program", work_type)
    return text, f"GNU {variant} Public", f"version {version} of"


# Each tuple holds a template text followed by the phrases required for a match.
_LICENSE_TEXTS = {
    "MIT": [(_MIT, "without restriction")],
    "ISC": [(_ISC, "for any purpose with or without fee")],
    "BSD-2-Clause": [(_BSD.format(""), "are permitted provided")],
    "BSD-3-Clause": [
        (_BSD.format(_BSD_THIRD_CLAUSE), "are permitted provided", "to endorse")
    ],
    "Apache-2.0": [(_APACHE_HEADER, "under the Apache License, Version 2.0")],
    "CC0-1.0": [(_CC0_PURPOSE, "Related Rights")],
    "Unlicense": [(_UNLICENSE, "is free and unencumbered", "public domain")],
    "GPL-2.0": [_gnu_header("General", "2")],
    "GPL-3.0": [_gnu_header("General", "3")],
    "LGPL-2.1": [_gnu_header("Lesser General", "2.1", "library")],
    "LGPL-3.0": [_gnu_header("Lesser General", "3")],
    "AGPL-3.0": [_gnu_header("Affero General", "3")],
    "GFDL-1.3": [(_GFDL_HEADER, "Free Documentation License, Version 1.3")],
    "MPL-2.0": [(_MOZILLA_HEADER, "Mozilla Public License, v. 2.0")],
    "All-Rights-Reserved": [("All rights reserved.",)],
}

_SPDX_TAG = "SPDX-License-Identifier:"
UNKNOWN = "Unknown"


def _generate_template_texts(
    license_id: str, names: list[str]
) -> Iterator[tuple[str, ...]]:
    yield from _LICENSE_TEXTS.get(license_id, ())
    for prefix, connector, name in product(
        _DECLARATION_PREFIXES, _DECLARATION_CONNECTORS, names
    ):
        yield f"{prefix} {connector} {name}.", f"{connector} {name}"
    for literal in filter(
        None, (_TITLES.get(license_id), names and f"{_SPDX_TAG} {license_id}")
    ):
        yield literal, literal


TEMPLATES = (
    *(
        LicenseTemplate(license_id, category, text, tuple(required_phrases))
        for category, licenses in _LICENSE_NAMES.items()
        for license_id, names in licenses.items()
        for text, *required_phrases in _generate_template_texts(license_id, names)
    ),
    # Fallback templates: a known licence following these prefixes takes precedence.
    *(
        LicenseTemplate(UNKNOWN, "unknown", text, (text,))
        for text in ("Licensed under", _SPDX_TAG)
    ),
)
