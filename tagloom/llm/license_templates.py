"""Standard texts and notices of common licenses, keyed by SPDX id."""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

_MIT = f"""{_MIT_GRANT}
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""

_APACHE_HEADER = f"""{_APACHE_NOTICE}
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version.
"""


def _build_gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    """Return the file header, short notice and title of a GNU license."""
    return (
        _GNU_HEADER.format(name=name, version=version),
        f"Licensed under the GNU {name}, version {version}",
        f"GNU {name} Version {version}, {date}",
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
        f"Licensed under CC {code} 4.0",
    )


ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

_LICENSE_TEXTS = {
    "MIT": (
        _MIT,
        _MIT_GRANT,
        "Licensed under the MIT License",
        "Released under the MIT License",
    ),
    "Apache-2.0": (
        _APACHE_HEADER,
        _APACHE_NOTICE,
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (_BSD.format(""),),
    "BSD-3-Clause": (_BSD.format(_BSD_THIRD_CLAUSE),),
    "ISC": (_ISC,),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (_MPL_HEADER, "Mozilla Public License Version 2.0"),
    "GPL-1.0": _build_gnu_templates("General Public License", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_templates(
        "Library General Public License", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "Lesser General Public License", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_templates(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in _LICENSE_TEXTS.items()
} | {ALL_RIGHTS_RESERVED: ("All rights reserved",)}
