"""Templates for common licences and their notices, in the markup parsed by ``licenses.compile_template``."""

from typing import NamedTuple

# Evidence levels of a match, from weakest to strongest. An excerpt says nothing about the surrounding terms.
NAME, EXCERPT, NOTICE, FULL_TEXT = range(4)


class Template(NamedTuple):
    """A licence pattern and the label assigned to texts that match it."""

    label: str
    markup: str
    evidence: int = NOTICE


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _replaceable(name: str, max_words: int) -> str:
    return f'<<var;name="{name}";words="{max_words}">>'


_VERSION = _optional("version")
_BULLET = _replaceable("bullet", 1)
_HOLDER = _replaceable("holder", 12)

# Name-only templates for three licence families.
FAMILY_NAMES = (
    Template("mit", "MIT License", NAME),
    Template("apache", "Apache License", NAME),
    Template("gpl", "General Public License", NAME),
)

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
    OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_replaceable("work", 12)} to deal in the {_replaceable("name", 2)} without restriction,"""
_MIT_TERMS = f"""including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice"""
_ISC_TERMS = f"""and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER}
    DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
    OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licences that are usually quoted. Excerpts match the opening; full texts match the grant, conditions and disclaimer.
_EXCERPTS = (
    Template("mit-excerpt", _MIT_GRANT, EXCERPT),
    Template("isc-excerpt", _ISC_GRANT, EXCERPT),
    Template("bsd-excerpt", _BSD_CONDITIONS, EXCERPT),
)
_FULL_TEXTS = (
    Template("mit-full-text", f"{_MIT_GRANT} {_MIT_TERMS}", FULL_TEXT),
    Template("isc-full-text", f"{_ISC_GRANT} {_ISC_TERMS}", FULL_TEXT),
    Template(
        "bsd-2-clause-full-text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}", FULL_TEXT
    ),
    Template(
        "bsd-3-clause-full-text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        FULL_TEXT,
    ),
)

# Notices for licences that are usually referenced by name only.
_NOTICES = (
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "apache-2.0",
        f"{_optional('Licensed under the')} Apache License, {_VERSION} 2.0",
    ),
    Template("mpl-2.0", f"Mozilla Public License, {_VERSION} {_optional('v.')} 2.0"),
    Template("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    Template(
        "all-rights-reserved",
        f"{_optional(f'Copyright {_HOLDER}')} All rights reserved.",
    ),
)

_PUBLISHER = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)
_GNU_NOTICES = tuple(
    Template(
        f"{family}-{float(version)}",
        f"GNU {qualifier} General Public License {_PUBLISHER} version {version}",
    )
    for family, qualifier, versions in (
        ("gpl", "", (2, 3)),
        ("lgpl", "Lesser", (2.1, 3)),
        ("agpl", "Affero", (3,)),
    )
    for version in versions
)

# Creative Commons licence codes mapped to their full names.
_CC_LICENSE_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICES = tuple(
    Template(f"cc-{code}-{version}", f"{_optional('Licensed under')} {name} {version}")
    for code, full_name in _CC_LICENSE_NAMES.items()
    for name in (f"CC {code}", f"Creative Commons {full_name}")
    for version in ("3.0", "4.0")
)

TEMPLATES = (
    *FAMILY_NAMES,
    *_EXCERPTS,
    *_FULL_TEXTS,
    *_NOTICES,
    *_GNU_NOTICES,
    *_CC_NOTICES,
)
