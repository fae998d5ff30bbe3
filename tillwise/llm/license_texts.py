"""Names and standard notices of common licenses, as (label, template) pairs. The text is quoted from the licenses."""

# Phrases that name a license, whether or not they grant it.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


_COPYRIGHT = _optional('Copyright <<var;name="holder";words="1,15">>')
_LICENSED_UNDER = f"""{_optional('This <<var;name="work";words="1,3">> is')} <<var;name="licensed";words="1,1">> under
    {_optional("the terms of")} {_optional("the")} {_optional("a")}"""

_BSD_TERMS = f"""{_COPYRIGHT} {_optional("All rights reserved.")}
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    <<var;name="bullet";words="0,1">> Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    <<var;name="bullet";words="0,1">> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

_LICENSE_GRANTS = (
    (
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache License, {_optional("Version")} 2.0
        {_optional('(the "License"); you may not use this file except in compliance with the License.')}""",
    ),
    ("bsd-2-clause", f"{_BSD_TERMS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""{_BSD_TERMS} <<var;name="bullet";words="0,1">> Neither the name of <<var;name="holder";words="1,15">> nor
        the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    *(
        (f"cc-{terms}-4.0", f"{_LICENSED_UNDER} CC {terms} 4.0")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        (
            f"cc-{terms}-4.0",
            f"{_LICENSED_UNDER} Creative Commons {title} 4.0 {_optional('International License')}",
        )
        for terms, title in _CREATIVE_COMMONS.items()
    ),
    *(
        (label, f"{_LICENSED_UNDER} {title}, {_optional('version')} {version}")
        for label, (title, version) in _GNU.items()
    ),
    *(
        (
            label,
            f"""<<var;name="program";words="1,5">> is free software: you can redistribute it and/or modify it under
            the terms of the {title} as published by the Free Software Foundation, {_optional("either")} version
            {version} {_optional("of the License")} {_optional("or (at your option) any later version.")}""",
        )
        for label, (title, version) in _GNU.items()
    ),
    (
        "isc",
        f"""{_COPYRIGHT} Permission to use, copy, modify, and {_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("mit", f"{_LICENSED_UNDER} MIT License"),
    (
        "mit",
        f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";words="1,12">>, to deal in the <<var;name="software";words="1,2">> without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the <<var;name="software";words="1,2">>, and to permit persons to whom the
        <<var;name="software is";words="2,3">> furnished to do so, subject to the following conditions:""",
    ),
    (
        "mpl-2.0",
        f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        {_optional("If a copy of the MPL was not distributed with this file, You can obtain one at")}""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Templates for license grants, SPDX identifiers and all-rights-reserved notices.
NOTICES = (
    *_LICENSE_GRANTS,
    *((label, f"SPDX-License-Identifier: {label}") for label in dict(_LICENSE_GRANTS)),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)
