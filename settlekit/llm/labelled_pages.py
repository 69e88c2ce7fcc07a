"""Labelled page layouts from which the main-text model learns.

All pages are made up. ``*`` after a tag's name marks elements whose blocks are main text. ``{s}``, ``{m}`` and ``{l}`` stand for
short, medium and long filler texts. Each layout is filled many times over.
"""

from __future__ import annotations

import random

LAYOUTS = (
    "<nav><ul><li><a>{s}</a></li><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><div class='ad'>{m}</div>"
    "<article><h1*>{s}</h1><p*>{l}</p><p*>{s}</p><p*>{m}</p></article><footer>&copy; {s} &middot; {m}</footer>",
    "<header><a>{s}</a><a>{s}</a></header><main><h1*>{m}</h1><p*>{m}</p><h2*>{s}</h2><p*>{l}</p><ul><li*>{s}</li><li*>{m}</li></ul></main>"
    "<aside><h3>{s}</h3><p>{m}</p><ul><li><a>{s}</a></li></ul></aside><footer><p>{m}</p></footer>",
    "<div id='header'><h2>{s}</h2></div><div id='menu'><a>{s}</a> <a>{s}</a></div><div id='content' class='post'><h1*>{s}</h1><p*>{l}</p>"
    "<p*>{l}</p></div><div id='sidebar'><p>{m}</p><a>{s}</a></div><div id='footer'>{m}</div>",
    "<div class='cookie-notice'><p>{m}</p><button>{s}</button></div><article><header><h1*>{s}</h1></header><p*>{l}</p><blockquote*>{m}</blockquote>"
    "<p*>{m}</p><form><label>{s}</label><button>{s}</button></form></article><footer>{s}</footer>",
    "<nav><a>{s}</a><a>{s}</a></nav><article><h1*>{s}</h1><p*>{m}</p><p*>{l}</p></article><section class='comments'><h3>{s}</h3>"
    "<div class='comment'><p>{m}</p></div><div class='comment'><p>{l}</p></div></section><footer>{m}</footer>",
    "<article><h1*>{s}</h1><p*>{l}</p><div class='ad'><p>{m}</p></div><p*>{m}</p><aside><p>{l}</p></aside><p*>{l}</p>"
    "<div id='comments'><article class='comment'><p>{m}</p></article><p>{m}</p></div></article>",
    "<div class='banner notice'>{m}</div><div class='nav menu'><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></div><div class='entry article'>"
    "<h1*>{s}</h1><p*>{m}</p><table><tr><td*>{s}</td><td*>{s}</td></tr></table><pre*>{m}</pre></div><div class='related'><a>{m}</a></div>",
    "<div role='alert'>{m}</div><main><article><h1*>{s}</h1><p*>{l}</p><p*>{s}</p><div class='advert promo'>{s}</div><p*>{m}</p>"
    "<div class='share social'><a>{s}</a></div></article><form><p>{m}</p></form></main><footer><nav><a>{s}</a></nav></footer>",
    "<h1*>{s}</h1><p*>{l}</p><p*>{m}</p><p*>{s}</p>",
    "<div><a>{s}</a> <a>{s}</a> <a>{s}</a></div><div><h1*>{s}</h1><div*>{l}</div><div*>{m}</div></div><div>&copy; {s}</div>",
    "<div class='newsletter subscribe'><p>{m}</p></div><section><h2*>{s}</h2><p*>{l}</p><figure><figcaption*>{s}</figcaption></figure></section>"
    "<div class='reader-comments replies'><ul><li><p>{l}</p></li><li><p>{m}</p></li></ul></div>",
)
WORDS = "time people way water words long part place back work years good great small world house page point city play air line own".split()
COPIES = 30


def filled_pages(seed: int = 11) -> list[str]:
    """Every layout ``COPIES`` times with filler of varying length."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high))).capitalize()
        return words + rng.choice(["", ".", ".", "!"])

    fill = {"{s}": (1, 7), "{m}": (3, 25), "{l}": (15, 200)}
    pages = []
    for layout in LAYOUTS * COPIES:
        for mark, size in fill.items():
            head, *rest = layout.split(mark)
            layout = head + "".join(text(*size) + part for part in rest)
        pages.append(layout)
    return pages
