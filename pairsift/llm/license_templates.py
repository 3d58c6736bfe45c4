"""Standard templates for the mentions, notices and full texts of common licenses."""

from __future__ import annotations

from pairsift.llm.license_markup import Template

MENTION = "mention"
NOTICE = "notice"
FULL_TEXT = "full text"


def optional(markup: str) -> str:
    return f"<<beginOptional>> {markup} <<endOptional>>"


def replaceable(name: str, match: str) -> str:
    return f'<<var;name="{name}";match="{match}">>'


_GRANTED = replaceable(
    "verb", "licensed|licenced|released|distributed|published|provided|available"
)
_UNDER = f"{_GRANTED} under {optional('the terms of')} {optional(replaceable('article', 'the|a|an'))}"
_LICENSE = replaceable("spelling", "license|licence")
_HOLDER = replaceable("holder", ".{1,12}")
_WORK = replaceable("work", ".{1,4}")


def _version_markup(number: int) -> str:
    return f"{replaceable('version', f'version {number}|v {number}|v{number}|{number}')} {optional('0')}"


# Phrases that identify a license regardless of context.
MENTIONS = (
    Template("mit", MENTION, "under the MIT License"),
    Template("apache-2", MENTION, "Apache License, Version 2"),
    Template("cc-by-nc", MENTION, "CC BY-NC"),
)

# Map each GNU license label to its variant (the words between "GNU" and "General Public License") and version.
_GNU = {
    "gpl-2": ("", 2),
    "gpl-3": ("", 3),
    "lgpl-3": ("Lesser", 3),
    "agpl-3": ("Affero", 3),
}

# Map each Creative Commons license label to its short and long names.
_CREATIVE_COMMONS = {
    "cc-by": "CC BY|Creative Commons Attribution",
    "cc-by-sa": "CC BY-SA|Creative Commons Attribution-ShareAlike",
    "cc-by-nd": "CC BY-ND|Creative Commons Attribution-NoDerivatives",
    "cc-by-nc": "CC BY-NC|Creative Commons Attribution-NonCommercial",
    "cc-by-nc-sa": "CC BY-NC-SA|Creative Commons Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "CC BY-NC-ND|Creative Commons Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSION = replaceable("version", "1 0|2 0|2 5|3 0|4 0")

NOTICES = (
    Template("mit", NOTICE, f"{_UNDER} MIT {_LICENSE}"),
    Template(
        "apache-2",
        NOTICE,
        f"{_UNDER} Apache {optional(_LICENSE)} {_version_markup(2)} "
        + optional(
            '(the "License"); you may not use this file except in compliance with the License.'
        ),
    ),
    Template(
        "mpl-2",
        NOTICE,
        f"is subject to the terms of the Mozilla Public License, {_version_markup(2)}",
    ),
    Template(
        "all-rights-reserved",
        NOTICE,
        f"{optional(f'Copyright {_HOLDER}')} All rights reserved.",
    ),
    Template(
        "cc0",
        NOTICE,
        f"{_UNDER} {replaceable('name', 'CC0|Creative Commons Zero')} {optional('1.0 Universal')}",
    ),
    *(
        Template(
            label,
            NOTICE,
            f"{_UNDER} GNU {variant} General Public {_LICENSE}, {_version_markup(version)}",
        )
        for label, (variant, version) in _GNU.items()
    ),
    *(
        Template(
            label,
            NOTICE,
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General "
            f"Public License as published by the Free Software Foundation, {optional('either')} version {version} "
            f"{optional('of the License')} {optional('or (at your option) any later version.')}",
        )
        for label, (variant, version) in _GNU.items()
    ),
    *(
        Template(
            label,
            NOTICE,
            f"{_UNDER} {replaceable('name', names)} {_CC_VERSION} {optional('International')}",
        )
        for label, names in _CREATIVE_COMMONS.items()
    ),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
    {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
    BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
    (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_MIT = f"""
    {optional("MIT License")} {optional(f"Copyright {_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this {_WORK} and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = f"""
    {optional("ISC License")} {optional(f"Copyright {_HOLDER}")}
    Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

FULL_TEXTS = (
    Template("mit", FULL_TEXT, _MIT),
    Template("isc", FULL_TEXT, _ISC),
    Template("bsd-2-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
)

STANDARD_TEMPLATES = MENTIONS + NOTICES + FULL_TEXTS
