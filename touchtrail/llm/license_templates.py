"""Labelled license notices in SPDX template markup.

The longer templates are the license grants found in source file headers. Matching ignores case,
punctuation and line breaks.
"""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    markup: str


# License family names only. These detect a mention of a license, but not its version.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_LICENSE_MARKUP = '<<var;name="spelling";original="License";match="licen[cs]e">>'
_VERSION_MARKUP = "<<beginOptional>>version<<endOptional>>"

_GNU_TEMPLATES = tuple(
    Template(
        f"{label}-{version}",
        f"GNU {variant} General Public {_LICENSE_MARKUP} <<beginOptional>>as published by the Free Software "
        f"Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version "
        f"{version.removesuffix('.0')} <<beginOptional>>of the License<<endOptional>>",
    )
    for label, variant, versions in (
        ("gpl", "", ("2.0", "3.0")),
        ("lgpl", "Lesser", ("2.1", "3.0")),
        ("agpl", "Affero", ("3.0",)),
    )
    for version in versions
)

_CREATIVE_COMMONS_TEMPLATES = tuple(
    Template(
        f"cc-{terms}-{version}",
        f"{name} {version} <<beginOptional>>{jurisdiction}<<endOptional>>",
    )
    for terms, full_name in (
        ("by", "Attribution"),
        ("by-sa", "Attribution-ShareAlike"),
        ("by-nd", "Attribution-NoDerivatives"),
        ("by-nc", "Attribution-NonCommercial"),
        ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
        ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    )
    for name in (f"CC {terms}", f"Creative Commons {full_name}")
    for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
)

NOTICE_TEMPLATES = (
    *_GNU_TEMPLATES,
    *_CREATIVE_COMMONS_TEMPLATES,
    Template(
        "apache-2.0",
        f"under the Apache {_LICENSE_MARKUP}, {_VERSION_MARKUP} 2.0 <<beginOptional>>(the License); you may not "
        'use <<var;name="subject";original="this file";match=".{1,60}">> except in compliance with '
        "the License<<endOptional>>",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        '<<var;name="subject";original="this software";match=".{1,200}">>, to deal in the '
        '<<var;name="term";original="Software";match="software|materials">> without restriction',
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute "
        '<<var;name="subject";original="this software";match=".{1,60}">> for any purpose with or '
        "without fee is hereby granted, provided that",
    ),
    Template(
        "bsd",
        "Redistribution and use <<beginOptional>>of "
        '<<var;name="subject";original="this software";match=".{1,60}">><<endOptional>> in source '
        "and binary forms, with or without modification, are permitted provided that",
    ),
    Template(
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public {_LICENSE_MARKUP}, "
        '<<var;name="version";original="v.";match="v|version">> 2.0',
    ),
    Template(
        "unlicense",
        'free and unencumbered <<var;name="subject";original="software";match=".{1,40}">> '
        "released into the public domain",
    ),
    Template("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    Template(
        "all-rights-reserved",
        "All <<beginOptional>>other<<endOptional>> rights reserved",
    ),
)
