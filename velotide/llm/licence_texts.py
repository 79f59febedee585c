"""Known licences: full texts, and the notices that name a licence.

Long texts lie in licence_files, each under the licence's name.
"""

import re
from importlib import resources

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_APACHE_LINE = 'Licensed under the Apache License, Version 2.0 (the "License");'


def long_texts() -> list[tuple[str, str]]:
    """The texts in licence_files, with and without the advice on use after the
    terms, each as it is and with every paragraph on one line."""
    found = []
    for file in sorted(resources.files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
        body = file.read_text(encoding="utf-8")
        found.append((file.name.removesuffix(".txt"), body))
        end = re.search(r"(?m)^\s*(END OF TERMS AND CONDITIONS|(?=ADDENDUM: How to use))", body)
        if end:
            found += [(found[-1][0], body[:end.end()]), (found[-1][0], body[:end.start()])]
    return found + [(name, one_line_each(body)) for name, body in found]


def one_line_each(body: str) -> str:
    """The text with every paragraph on one line; copyright lines stay apart."""
    apart = re.sub(r"(?m)^(.*Copyright \(C\).*)$", r"\n\1\n", body)
    return "\n\n".join(" ".join(x.split()) for x in re.split(r"\n\s*\n", apart))


def gnu_headers() -> list[tuple[str, str]]:
    """What the GNU licences ask to be put at the top of source files."""
    found = []
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1 3"), ("AGPL", "Affero ", "3")):
        for version in versions.split():
            name = f"{short}-{version if '.' in version else version + '.0'}"
            for work in ("program", "library", "software", "file"):
                start = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the "
                         f"GNU {kind}General Public License as published by the Free Software Foundation, ")
                found += [(f"{name}-or-later", f"{start}either version {version} of the License, or (at your option) any later version."),
                          (f"{name}-only", f"{start}version {version} of the License."), (f"{name}-only", f"{start}version {version}.")]
    return found


#: Licence name (as in the SPDX list) and a text or notice that stands for it.
LICENCE_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_DISCLAIMER}"),
    ("ISC", f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_TERMS}\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD_TERMS}\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD_TERMS}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}"),
    *long_texts(),
    *gnu_headers(),
    ("Apache-2.0", _APACHE_LINE),
    ("Apache-2.0", f"{_APACHE_LINE} you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
