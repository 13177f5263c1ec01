"""Built-in license texts and notices, keyed by SPDX identifier.

Long licenses are matched by their standard notices and by the texts in `full_licenses`. That
directory does not include the AGPL or the Creative Commons NC and ND licenses. Use
`read_license_folder` to load more.
"""

from collections.abc import Iterator
from importlib import resources
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MPL_1_NOTICE = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.mozilla.org/MPL/

Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY
KIND, either express or implied. See the License for the specific language governing rights and
limitations under the License.
"""
_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, {versions}.
"""
_GNU_VERSIONS = (
    "either version {n} of the License, or (at your option) any later version",
    "either version {n}, or (at your option) any later version",
    "version {n} of the License",
    "version {n}",
)
_GNU_DISCLAIMER = """
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title}
for more details.
"""
_GNU_COPY = """
You should have received a copy of the {title} along with this {work}. If not, """
_GNU_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
_GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>.",
    *(
        f"write to the Free Software Foundation, Inc., {address}."
        for address in _GNU_ADDRESSES
    ),
)
_GFDL_NOTICE = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version {n} or any later version published by the Free Software
Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of
the license is included in the section entitled "GNU Free Documentation License".
"""
_CC0_NOTICE = """
To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed
without any warranty.
"""
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Full texts of short licenses and standard notices of long ones.
TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_NOTICE,
    "MPL-2.0": _MPL_NOTICE,
}
# License families as (SPDX identifier prefix, full name, versions).
FAMILIES = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
)
# Phrases that introduce a one-sentence license grant.
GRANTS = (
    "License:",
    "SPDX-License-Identifier:",
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
_COMMONS_SPELLINGS = ("{stem} {n}", "{title} {n}", "{title} {n} International")
_SOFTWARE_SPELLINGS = (
    "{stem} {n}",
    "{stem} v{n}",
    "{title} {n}",
    "{title} v{n}",
    "{title}, version {n}",
)
NO_LICENSE = "LicenseRef-All-Rights-Reserved"


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) for full texts, notices, and `TEXTS` with and without a title."""
    yield NO_LICENSE, "All rights reserved."
    for name, text in full_texts().items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        # The appendix on how to apply a license is often omitted.
        yield from (
            (name, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        )
    for stem, title, versions in FAMILIES:
        for version in versions:
            yield from (
                (f"{stem}-{version}", text)
                for text in _generate_notices(stem, title, version)
            )
    for name, text in TEXTS.items():
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            yield name, f"{title}\n{text}"
    for spdx_id, name in _generate_name_variants():
        for wording in (
            name,
            f"the {name}",
            f"the {name} License",
            f"a {name} License",
        ):
            yield from ((spdx_id, f"{grant} {wording}.") for grant in GRANTS)


def full_texts() -> dict[str, str]:
    """Load the bundled full texts of long licenses, keyed by SPDX identifier."""
    files = (resources.files(__package__) / "full_licenses").iterdir()
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}


def _generate_notices(stem: str, title: str, version: str) -> Iterator[str]:
    """Yield the standard notices for a license version, excluding those already in `TEXTS`."""
    if stem.endswith("GPL"):
        full_suffixes = (
            _GNU_DISCLAIMER + _GNU_COPY + source for source in _GNU_SOURCES
        )
        suffixes = ("", _GNU_DISCLAIMER, *full_suffixes)
        for work, template, suffix in product(
            ("program", "library", "file"), _GNU_VERSIONS, suffixes
        ):
            version_clause = template.format(n=version.removesuffix(".0"))
            yield (_GNU_GRANT + suffix).format(
                work=work, title=title, versions=version_clause
            )
    elif stem.startswith("CC-BY"):
        jurisdiction = "Unported" if version == "3.0" else "International"
        url = f"https://creativecommons.org/licenses/{stem.removeprefix('CC-').lower()}/{version}/"
        for article in ("a", "the"):
            grant = f"This work is licensed under {article} {title} {version} {jurisdiction} License."
            yield grant
            yield f"{grant} To view a copy of this license, visit {url}"
    elif stem == "GFDL":
        yield _GFDL_NOTICE.format(n=version)
    elif stem == "CC0":
        yield _CC0_NOTICE
    elif (stem, version) == ("MPL", "1.1"):
        yield _MPL_1_NOTICE


def _generate_name_variants() -> Iterator[tuple[str, str]]:
    yield from ((spdx_id, spdx_id) for spdx_id in TEXTS)
    for stem, title, versions in FAMILIES:
        templates = _COMMONS_SPELLINGS if stem.startswith("CC") else _SOFTWARE_SPELLINGS
        for version, template in product(versions, templates):
            for version_label in dict.fromkeys([version, version.removesuffix(".0")]):
                yield f"{stem}-{version}", template.format(
                    stem=stem, title=title, n=version_label
                )
