"""Wordings of common licence notices, by licence and form.

The phrases in <angle brackets> tell a licence and its version from others.
"""

GNU = {"GPL": ("GNU General Public License", ("1", "2", "3")),
       "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
       "LGPL-Library": ("GNU Library General Public License", ("2",)),
       "AGPL": ("GNU Affero General Public License", ("3",))}
GNU_NAMES = {(k.removesuffix("-Library") + "-" + (v if "." in v else v + ".0")): (name, v)
             for k, (name, versions) in GNU.items() for v in versions}
CREATIVE_COMMONS = [(kind, version) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
                    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

TEMPLATES = {
    "Apache-2.0 short": "Licensed under the <Apache License>, Version <2.0>.",
    "Apache-1.1 short": "Licensed under the <Apache License>, Version <1.1>.",
    "Apache-2.0 notice": """
        Licensed under the <Apache License>, Version <2.0> (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MIT short": "Released under the <MIT> License.",
    "BSD short": "Released under the <BSD> License.",
    "BSD-2-Clause short": "Released under the <BSD 2-Clause> License.",
    "BSD-3-Clause short": "Released under the <BSD 3-Clause> License.",
    "ISC short": "Released under the <ISC> License.",
    "Zlib short": "Released under the <zlib> License.",
    "BSL-1.0 short": "Distributed under the <Boost Software License>, Version <1.0>.",
    "Unlicense text": """
        This is free and unencumbered software released into the <public domain>. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software.""",
    "MIT text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "ISC text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
    **{f"{k} short": f"This work is licensed under the <{name}>, version <{version}>."
       for k, (name, version) in GNU_NAMES.items()},
    **{f"{k} notice": f"""
        This program is free software: you can redistribute it and/or modify it under the terms of the
        <{name}> as published by the Free Software Foundation, either version <{version}> of
        the License, or (at your option) any later version."""
       for k, (name, version) in GNU_NAMES.items()},
    "MPL-1.1 notice": """
        The contents of this file are subject to the <Mozilla Public License> Version <1.1> (the
        "License"); you may not use this file except in compliance with the License.""",
    "EPL-1.0 short": "Made available under the terms of the <Eclipse Public License> v<1.0>.",
    "EPL-2.0 short": "Made available under the terms of the <Eclipse Public License> v<2.0>.",
    "MPL-2.0 notice": """
        This Source Code Form is subject to the terms of the <Mozilla Public License>, v. <2.0>. If a copy
        of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "CC0-1.0 short": "Licensed under <CC0 1.0>.",
    **{f"CC-{kind}-{version} short": f"Licensed under <CC {kind} {version}>."
       for kind, version in CREATIVE_COMMONS},
    "all rights reserved": "All rights reserved.",
}
