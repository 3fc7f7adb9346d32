"""Well-known license notices and grants, labeled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a `license`. Licenses in the same `family` have similar text."""

    license: str
    family: str
    text: str


# License names as they appear in one-line notices.
NOTICES = (
    Template("AGPL-3.0", "GNU", "GNU Affero General Public License, version 3"),
    Template("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    Template("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    Template("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    Template("CC-BY-4.0", "CC", "CC BY 4.0"),
    Template("CC-BY-4.0", "CC", "Creative Commons Attribution 4.0"),
    Template("CC-BY-NC-4.0", "CC", "CC BY-NC 4.0"),
    Template("CC-BY-NC-4.0", "CC", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-NC-SA-4.0", "CC", "CC BY-NC-SA 4.0"),
    Template("CC-BY-ND-4.0", "CC", "CC BY-ND 4.0"),
    Template("CC-BY-SA-4.0", "CC", "CC BY-SA 4.0"),
    Template("CC-BY-SA-4.0", "CC", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC0-1.0", "CC", "CC0 1.0 Universal"),
    Template("GPL-2.0", "GNU", "GNU General Public License, version 2"),
    Template("GPL-3.0", "GNU", "GNU General Public License, version 3"),
    Template("LGPL-3.0", "GNU", "GNU Lesser General Public License, version 3"),
    Template("LicenseRef-Proprietary", "Proprietary", "All rights reserved"),
    Template("MIT", "MIT", "the MIT License"),
    Template("MPL-2.0", "MPL", "Mozilla Public License, version 2.0"),
)

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_APACHE_HEADER = """
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at"""
_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means."""

# Standard license grant paragraphs.
GRANTS = (
    Template("AGPL-3.0", "GNU", _GNU_HEADER.format("Affero General", 3)),
    Template("Apache-2.0", "Apache", _APACHE_HEADER),
    Template("BSD-2-Clause", "BSD", _BSD_TERMS),
    Template("BSD-3-Clause", "BSD", _BSD_TERMS + _BSD_ENDORSEMENT),
    Template("GPL-2.0", "GNU", _GNU_HEADER.format("General", 2)),
    Template("GPL-3.0", "GNU", _GNU_HEADER.format("General", 3)),
    Template("ISC", "ISC", _ISC_GRANT),
    Template("LGPL-3.0", "GNU", _GNU_HEADER.format("Lesser General", 3)),
    Template("MIT", "MIT", _MIT_GRANT),
    Template("MPL-2.0", "MPL", _MPL_HEADER),
    Template("Unlicense", "Unlicense", _UNLICENSE_GRANT),
)

TEMPLATES = NOTICES + GRANTS
