"""Small pages with marked articles, to learn from where a table has none. All of them are made up."""

from __future__ import annotations

SENTENCES = (
    "The old bridge will close for repairs in the first week of spring, the town council said on Monday.",
    "Farmers in the valley expect a late harvest after a cold and wet summer.",
    "She had kept the letters in a wooden box for more than forty years before anyone asked to read them.",
    "A new line will connect the harbour with the northern suburbs, and trains are to run every ten minutes.",
    "Let the dough rest for an hour, then fold it twice and leave it to rise overnight.",
    "O museu abre aos domingos e recebe cerca de duzentas pessoas por dia.",
    "La biblioteca ha comprado tres mil libros nuevos durante el invierno.",
    "Der Verein sucht Helfer, die an zwei Abenden in der Woche Zeit haben.",
    "Researchers measured the depth of the lake at sixty points and found that it had hardly changed.",
    "How long the works will take is not yet known.",
)
HEADINGS = ("Bridge closed until June", "A late harvest", "Letters from the attic", "Bread for beginners", "Novos livros", "The lake, measured again")


def _page(number: int) -> str:
    """One of the example pages: menus, notices and other people's remarks around an article of some paragraphs."""
    heading = HEADINGS[number % len(HEADINGS)]
    told = [SENTENCES[(number * 3 + k) % len(SENTENCES)] for k in range(2 + number % 7)]
    container = "main" if number % 3 == 0 else "article"
    menu = "".join(f'<li><a href="/{k}">{name.split()[0]}</a></li>' for k, name in enumerate(HEADINGS))
    return (
        f'<html><body><header class="site-header">The Daily Example</header><nav class="menu"><ul>{menu}</ul></nav>'
        f"<{container}><h1>{heading}</h1>{''.join(f'<p>{sentence}</p>' for sentence in told)}</{container}>"
        f'<aside class="sidebar"><h3>More</h3><a href="/more">{HEADINGS[(number + 1) % len(HEADINGS)]}</a></aside>'
        f'<footer class="footer">All rights reserved. <a href="/terms">Terms</a></footer></body></html>'
    )


EXAMPLES = [_page(number) for number in range(24)]
