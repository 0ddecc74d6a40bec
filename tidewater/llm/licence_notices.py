"""Licence names and notices that a scan looks for.

Each entry has a label, its wording and its key phrases, which must stand in a text
word for word. A name is its own key phrase; a notice may have other words between
or in place of the rest, such as the holder's name.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


NAMES = [
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
]

NOTICES = [
    Notice("agpl", "gnu affero general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "bsd license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted",),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version",
        ("under the terms of the gnu general public license",),
    ),
    Notice(
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
        "license you may obtain a copy of the license at",
        ("you may not use this file except in compliance with the license",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
        "compile sell or distribute this software",
        ("free and unencumbered software released into the public domain",),
    ),
]
