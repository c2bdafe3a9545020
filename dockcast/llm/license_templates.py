"""Text templates for common licenses and their standard notices. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text of at least two words that identifies the license ``label``."""

    label: str
    text: str


# Phrases that identify a license family wherever they appear in a document.
FAMILY_PHRASES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_GNU_LICENSES = (
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", APACHE_NOTICE),
    Template("bsd-2-clause", BSD_GRANT),
    Template("bsd-3-clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}"),
    Template("cc0-1.0", "CC0 1.0"),
    *(
        Template(f"cc-{code.lower()}-4.0", f"CC {code} 4.0")
        for code, _ in _CREATIVE_COMMONS
    ),
    *(
        Template(f"cc-{code.lower()}-4.0", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS
    ),
    *(
        Template(label, f"GNU {name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(label, _GNU_NOTICE.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
    ),
    Template("isc", ISC_GRANT),
    Template("mit", "under the MIT License"),
    Template("mit", MIT_GRANT),
    Template("mpl-2.0", MPL_NOTICE),
    Template("unlicense", UNLICENSE_GRANT),
)
