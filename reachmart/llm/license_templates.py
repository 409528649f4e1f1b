"""Text templates for licence detection. Braces mark key phrases, which must match exactly."""

# Licence names matched anywhere in a text, mapped to their licence family.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices and opening clauses of public licences, labelled with their lowercase SPDX identifiers.
_BSD_CLAUSES = (
    "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that "
    "the following conditions are met: 1. {Redistributions of source code must retain} the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. {Redistributions in binary form must reproduce} the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NOTICES = (
    ("mit", "released under the {MIT License}"),
    ("mit", "licensed under the {MIT License}"),
    (
        "mit",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("apache-2.0", "{Apache License} Version {2.0}, January 2004"),
    ("bsd-2-clause", _BSD_CLAUSES),
    ("bsd-3-clause", _BSD_CLAUSES + " 3. {Neither the name} of"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, {provided that} the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to {alter it and redistribute it freely}",
    ),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    ("mpl-2.0", "{Mozilla Public License} Version {2.0}"),
    ("epl-2.0", "under the terms of the {Eclipse Public License} {2.0}"),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("cc0-1.0", "{CC0 1.0} Universal"),
    ("proprietary", "{All rights reserved}"),
)

# GNU and Creative Commons licence variants and their versions.
_GNU = (
    ("gpl", "General", ("2", "3")),
    ("lgpl", "Lesser General", ("2.1", "3")),
    ("agpl", "Affero General", ("3",)),
)
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def _build_templates() -> tuple[tuple[str, str], ...]:
    templates = list(_NOTICES)
    for family, name, versions in _GNU:
        for version in versions:
            label, title = (
                f"{family}-{float(version)}",
                f"{{GNU {name} Public License}}",
            )
            publisher_clause = "as published by the Free Software Foundation, either"
            templates += [
                (label, f"{title}{separator} {{version {version}}}")
                for separator in (",", f" {publisher_clause}")
            ]
    for terms, name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            variants = (
                f"{{CC {terms} {version}}}",
                f"Creative Commons {{{name} {version}}}",
            )
            templates += [(f"cc-{terms}-{version}", variant) for variant in variants]
    spdx_ids = sorted({label for label, _ in templates} - {"proprietary"})
    return (
        *templates,
        *((label, f"{{SPDX-License-Identifier: {label}}}") for label in spdx_ids),
    )


TEMPLATES = _build_templates()
