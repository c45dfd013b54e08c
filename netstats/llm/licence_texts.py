"""Known licence texts and one-line notices.

Long licences lie in ``licence_files``, each named for its licence; what follows
an underscore in a file's name tells wordings of the same licence apart. Many
licences are handed around in several editions, such as with an earlier address
of their publisher or without the appendix. Each edition is listed as a text.
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_AS_IS}"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_SHORT = [
    ("MIT", _MIT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice "
            f"appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_GRANT}{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_GRANT}{_BSD_NAMES}{_BSD_WARRANTY}"),
]

_TITLES = {
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
}


def _titled(licence: str, text: str) -> list[str]:
    """The text alone and below its usual titles, with numbered clauses and with bullets."""
    titles = ["", *_TITLES[licence], *(f"The {t}" for t in _TITLES[licence])]
    bullets = re.sub(r"(?m)^\d\. ", "* ", text)
    return [f"{title}\n{t}" for t in dict.fromkeys([text, bullets]) for title in titles]


_FSF_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Further wordings of a licence, as (pattern, replacement).
_REWORDED = {
    "Apache-2.0": (r"(?m)^\s*Copyright \[yyyy\].*$", ""),  # as if filled in, which makes it a copyright line
    "CC-BY-SA-4.0": (r"^", "Creative Commons "),
    "GPL-2.0": (r"GNU\s+Lesser", "GNU Library"),
    "GPL-3.0": (r"licenses/why-not-lgpl", "philosophy/why-not-lgpl"),
    "LGPL-2.0": (r"How to Apply These", "Appendix: How to Apply These"),
}


def _editions(licence: str, text: str) -> set[str]:
    """The text in all editions that are in use."""
    texts = {text}
    if licence in _REWORDED:
        texts.add(re.sub(*_REWORDED[licence], text))
    for t in list(texts):
        for address in ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
                        "675 Mass Ave, Cambridge, MA 02139, USA"):
            texts.add(re.sub(_FSF_ADDRESS, address, t))
        online = re.sub(rf"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc\.,\s+{_FSF_ADDRESS}",
                        "see <https://www.gnu.org/licenses/>", t)
        texts.add(re.sub(_FSF_ADDRESS, "<https://fsf.org/>", online).replace("Ty Coon", "Moe Ghoul"))
    for t in list(texts):
        terms, end, _ = t.partition(_END_OF_TERMS)
        texts |= {terms, terms + end}
    return texts


def long_licences() -> dict[str, str]:
    """The texts of ``licence_files`` by file name without its ending."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8")
            for f in files(__package__).joinpath("licence_files").iterdir() if f.name.endswith(".txt")}


KNOWN_LICENCES = [
    *((licence, form) for licence, text in _SHORT for form in _titled(licence, text)),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *((name, f"SPDX-License-Identifier: {name}{which}")
      for name in ("GPL-2.0", "LGPL-2.1", "LGPL-3.0") for which in ("-only", "-or-later")),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    *((name.partition("_")[0], edition) for name, text in sorted(long_licences().items())
      for edition in sorted(_editions(name.partition("_")[0], text))),
]
