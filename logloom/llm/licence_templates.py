"""Templates of licence notices, file headers and full licence texts, by SPDX identifier."""

from __future__ import annotations

from importlib import resources

_GNU = {"GPL-2.0": ("General", "2", "program"), "GPL-3.0": ("General", "3", "program"), "AGPL-3.0": ("Affero General", "3", "program"),
        "LGPL-2.1": ("Lesser General", "2.1", "library"), "LGPL-3.0": ("Lesser General", "3", "library")}
_CREATIVE = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Common short notices and titles.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "BSD 3-Clause License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "ISC": ["ISC License"],
    "MIT": ["Released under the MIT License.", "MIT License",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    **{name: [f"This work is licensed under the GNU {kind} Public License, version {version}.", f"GNU {kind} Public License version {version}"]
       for name, (kind, version, _) in _GNU.items()},
    **{f"CC-{kind}-4.0": [f"Licensed under CC {kind} 4.0."] for kind in _CREATIVE},
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licences that are short enough to stand in a file's header.
SHORT_TEXTS = {
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                                "products derived from this software without specific prior written permission.\n"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""" + _AS_IS,
}

_GNU_GRANT = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
              "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_REST = (" This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details. You should have received "
             "a copy of the GNU {kind} Public License along with this {what}. If not, see <https://www.gnu.org/licenses/>.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
           "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")

# What the licences ask to be put at the top of every file.
HEADERS = {
    "Apache-2.0": [_APACHE, _APACHE + ' Unless required by applicable law or agreed to in writing, software distributed under the License is '
                   'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License '
                   "for the specific language governing permissions and limitations under the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    **{name: [text.format(kind=kind, version=version, what=what) for what in {what, "program"} for text in (_GNU_GRANT, _GNU_GRANT + _GNU_REST)]
       for name, (kind, version, what) in _GNU.items()},
}


def passages() -> list[tuple[str, str]]:
    """Licence and text of all notices and headers."""
    return [(name, text) for group in (NOTICES, HEADERS) for name, texts in group.items() for text in texts] + list(SHORT_TEXTS.items())


def full_texts() -> list[tuple[str, str]]:
    """Licence and text of all licences known in full."""
    files = resources.files("logloom.llm").joinpath("licence_texts").iterdir()
    return [*SHORT_TEXTS.items(), *sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))]
