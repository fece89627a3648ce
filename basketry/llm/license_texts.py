"""Template texts of licence notices by SPDX identifier; phrases in braces tell a licence from others.

BSD, GPL, LGPL and AGPL without a number stand for notices that leave the variant or version open.
"""

from __future__ import annotations

_BSD_OPENING = ("{Redistribution and use} in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met")
_BSD_TERMS = _BSD_OPENING + """:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_ADVERTISING = """3. {All advertising materials mentioning} features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder. """
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors {may be used to endorse or promote}
    products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT_OPENING = ("Permission is {hereby granted}, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to {deal in the Software} without restriction")

NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License}, {Version 2.0}.",
        "Licensed under the {Apache License 2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.{apache.org/licenses/LICENSE-2.0}",
    ],
    "BSD": ["Released under the {BSD} License.", _BSD_OPENING],
    "BSD-2-Clause": ["Released under the {BSD 2-Clause} License.", "Released under the {2-Clause BSD} License.",
                     _BSD_TERMS + _BSD_WARRANTY],
    "BSD-3-Clause": ["Released under the {BSD 3-Clause} License.", "Released under the {3-Clause BSD} License.",
                     _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY],
    "BSD-4-Clause": [_BSD_TERMS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY],
    "BSL-1.0": ["Distributed under the {Boost Software License}, {Version 1.0}."],
    "CC0-1.0": [
        "Released under {CC0 1.0} Universal",
        "Released under {CC0}",
        "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to "
        "this work",
    ],
    "EPL-1.0": ["made available under the terms of the {Eclipse Public License v1.0}"],
    "EPL-2.0": ["made available under the terms of the {Eclipse Public License 2.0}",
                "made available under the terms of the {Eclipse Public License v. 2.0}"],
    "ISC": [
        "Released under the {ISC} License.",
        """Permission to use, copy, modify, and/or {distribute this software for any purpose} with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights {reserved}."],
    "MIT": [
        "Released under the {MIT} License.",
        _MIT_OPENING,
        """Permission is {hereby granted}, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to {deal in the Software} without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
        SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
        OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": [
        "subject to the terms of the {Mozilla Public License}, {v. 2.0}.",
        "Licensed under the {Mozilla Public License}, {version 2.0}.",
        "Licensed under the {Mozilla Public License 2.0}",
    ],
    "Unlicense": [
        "Released under the {Unlicense}",
        "This is free and {unencumbered software} released into the public domain.",
        """This is free and {unencumbered software} released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    ],
    "Zlib": ["""This software is provided {as-is}, without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to {alter it and redistribute it freely}"""],
}

for _short, _name in {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under {{CC {_short} {_version}}}.",
            f"licensed under a {{Creative Commons {_name} {_version}}} {_scope} License",
        ]

for _short, _name, _versions in [("GPL", "GNU General", ["2", "3"]), ("LGPL", "GNU Lesser General", ["2.1", "3"]),
                                 ("LGPL", "GNU Library General", ["2"]), ("AGPL", "GNU Affero General", ["3"])]:
    NOTICES.setdefault(_short, []).append(f"licensed under the {{{_name} Public License}}")
    for _version in _versions:
        NOTICES.setdefault(f"{_short}-{_version if '.' in _version else _version + '.0'}", []).extend([
            f"This work is licensed under the {{{_name} Public License}}, {{version {_version}}}.",
            f"This work is licensed under the {{{_name} Public License v{_version}}}",
            f"under the terms of {{version {_version} of the {_name} Public License}}",
            f"you can redistribute it and/or modify it under the terms of the {{{_name} Public License}} as published by "
            f"the Free Software Foundation, either {{version {_version} of}} the License",
            f"Licensed under the {{{_short}v{_version}}}",
        ])

for _licence in [x for x in NOTICES if any(c.isdigit() for c in x) or x in ("ISC", "MIT", "Unlicense", "Zlib")]:
    NOTICES[_licence].append(f"{{SPDX-License-Identifier: {_licence}}}")
