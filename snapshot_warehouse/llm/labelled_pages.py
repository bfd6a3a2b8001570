"""Labelled pages to train the extraction model on: common page layouts, written for this purpose.

Each page is put together from parts that sites have in many forms.  The text
is made up and stands only for its length; elements with data-content are the
article, but for those with data-other in them, which browsers don't show.
"""

from __future__ import annotations

import random
import re

FILLER = "the old harbour was quiet while the boats came back with their catch and people waited on the wall for news of weather".split()
#: Ways to mark up the article, its surroundings and each kind of part that isn't article text.
ARTICLE = ("<article {k}>{x}</article>", "<main><article class='post' {k}>{x}</article></main>", "<div class='content' {k}>{x}</div>",
           "<div id='main-content' {k}>{x}</div>", "<main {k}>{x}</main>", "<div class='entry-content' {k}>{x}</div>", "<section class='article-body' {k}>{x}</section>",
           "<div class='story-text' {k}>{x}</div>", "<div {k}>{x}</div>", "<div itemprop='articleBody' {k}>{x}</div>")
AROUND = ("{x}", "<div class='wrapper'>{x}</div>", "<div id='page' class='container'>{x}</div>", "<div class='row'><div class='col'>{x}</div></div>")
MENU = ("<nav><ul>{links}</ul></nav>", "<div class='menu'><ul>{links}</ul></div>", "<div id='navbar'>{anchors}</div>", "<ul class='nav navigation'>{links}</ul>",
        "<div class='breadcrumb breadcrumbs'>{anchors}</div>", "<div class='pagination'>{anchors}</div>", "<div role='navigation'>{anchors}</div>")
HEADER = ("<header><h1>{few}</h1>{anchors}</header>", "<div id='header'><p>{few}</p></div>", "<header class='site-header'><div class='logo'>{few}</div><p>{some}</p></header>",
          "<div class='masthead banner top'>{few}</div>", "<header><p>{some}</p></header>",
          "<header><a href='/'><svg><text>{few}</text></svg></a>{anchors}</header>")
FOOTER = ("<footer>&copy; {few}</footer>", "<footer><p>{some}</p><p>{anchors}</p></footer>", "<div id='footer'><p>© {few} all rights reserved</p></div>",
          "<div class='copyright legal bottom'>{some}</div>", "<footer><div>{long}</div></footer>", "<footer>&copy; {few} &middot; {long}</footer>")
SIDEBAR = ("<aside><h3>{few}</h3><p>{some}</p></aside>", "<div class='sidebar'><h2>{few}</h2><ul>{links}</ul></div>", "<aside class='related'>{anchors}</aside>",
           "<div class='widget recent-posts'><ul>{links}</ul></div>", "<div class='related-articles more'><p>{some}</p>{anchors}</div>", "<aside><p>{long}</p></aside>",
           "<div id='sidebar-right'><p>{long}</p></div>", "<div class='author-bio about'><p>{some}</p></div>", "<div class='trending popular recommended'>{anchors}</div>")
NOTICE = ("<div class='cookie-notice'><p>{some}</p><button>{few}</button></div>", "<div id='consent' class='gdpr privacy'><p>{long}</p></div>",
          "<div class='popup modal overlay'><p>{some}</p></div>", "<div role='alert' class='notice alert'>{some}</div>", "<div role='dialog'><p>{some}</p></div>",
          "<div class='cookies cookie-banner'>{long}</div>", "<dialog open><p>{some}</p></dialog>", "<div class='message warning notification'>{some}</div>")
ADVERT = ("<div class='ad'>{some}</div>", "<div class='ads advert'><p>{long}</p></div>", "<div id='sponsored'><a href='/x'>{some}</a></div>",
          "<div class='promo promotion banner'><p>{some}</p></div>", "<section class='advertisement'><p>{long}</p></section>", "<div class='sponsor'><h3>{few}</h3><p>{some}</p></div>")
FORM = ("<form><label>{few}</label><input name='q'><button>{few}</button></form>", "<div class='newsletter subscribe'><p>{some}</p><form><input></form></div>",
        "<form class='search login'><p>{some}</p></form>", "<div class='signup'><h3>{few}</h3><p>{some}</p></div>", "<form><p>{long}</p></form>")
COMMENTS = ("<section id='comments'><h2>{few}</h2><div class='comment'><p>{long}</p></div><div class='comment'><p>{some}</p></div></section>",
            "<div class='comments-area'><ol class='comment-list'><li class='reply'><p>{long}</p></li><li><p>{some}</p></li></ol></div>",
            "<div class='discussion responses'><p>{long}</p><p>{long}</p></div>", "<section class='comments'><article class='comment'><p>{long}</p></article></section>",
            "<div id='disqus-thread' class='reader-comments user-comments'><div><b>{few}</b><p>{some}</p></div></div>")
SHARE = ("<div class='share social'>{anchors}</div>", "<ul class='sharing social-links tags'>{links}</ul>", "<div class='toolbar meta'>{anchors}</div>",
         "<div class='share'><svg><text>{few}</text></svg>{anchors}</div>")
HIDDEN = ("<div hidden><p>{long}</p></div>", "<div style='display:none'><p>{some}</p></div>", "<p aria-hidden='true'>{some}</p>")
BODY = ("<p>{long}</p>", "<p>{long}</p>", "<p>{some}</p>", "<p>{few}</p>", "<h2>{few}</h2>", "<h3>{few}</h3>", "<ul><li>{some}</li><li>{few}</li></ul>", "<blockquote><p>{some}</p></blockquote>",
        "<p><b>{few}</b><br>", "<ol><li>{some}</li></ol>", "<p>{some} <a href='/a'>{few}</a> {some}</p>", "<pre>{some}</pre>", "<figure><img src='a'><figcaption>{few}</figcaption></figure>",
        "<table><tr><th>{few}</th><td>{few}</td></tr></table>", "<div>{long}</div>", "<section><h2>{few}</h2><p>{long}</p></section>", "<dl><dt>{few}</dt><dd>{some}</dd></dl>", "<div><p>{long}</p></div>",
        "<video src='a' data-other>{some}</video>", "<p>{some} <audio src='a' data-other><a href='/a'>{few}</a></audio> {some}</p>", "<figure><canvas data-other>{some}</canvas></figure>",
        "<object data='a' data-other><p>{some}</p></object>", "<p>{long} <noscript data-other>{few}</noscript></p>", "<template data-other><p>{some}</p></template>",
        "<p>{long} <select data-other><option>{few}</option><option>{few}</option></select></p>", "<p>{some} <math><mi>{few}</mi><annotation data-other>{few}</annotation></math> {some}</p>",
        "<figure><svg><text>{few}</text></svg></figure>")


def labelled_pages(n: int = 1500, seed: int = 11) -> list[str]:
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(rng.choices(FILLER, k=rng.randint(least, most)))

    def part(forms: tuple[str, ...]) -> str:
        anchors = [f"<a href='/{i}'>{words(1, 4)}</a>" for i in range(rng.randint(2, 7))]
        return rng.choice(forms).format(few=words(1, 7), some=words(6, 20), long=words(18, 90), anchors=" ".join(anchors), links="".join(f"<li>{a}</li>" for a in anchors))

    pages = []
    for _ in range(n):
        sometimes = lambda forms, share: part(forms) if rng.random() < share else ""
        title = f"<h1>{words(2, 9)}</h1>"
        form = rng.choice(ARTICLE)
        if form.startswith(("<article", "<main", "<section")):  # elsewhere a header is the site's
            title = rng.choice((title, title, f"<header>{title}</header>"))
        body = rng.choice((title, title, "")) + "".join(part(BODY) for _ in range(rng.randint(1, 14)))
        inner = rng.random() < 0.3  # some sites put foreign parts among the article's own
        if inner:
            blocks = rng.choice((ADVERT, SIDEBAR, SHARE, FORM, NOTICE, COMMENTS, HIDDEN))
            # The article is then marked piece by piece, so that the foreign part stays unmarked.
            half = "".join(part(BODY) for _ in range(3))
            article = form.format(k="", x=f"<div data-content>{body}</div>{part(blocks)}<div data-content>{half}</div>")
        elif rng.random() < 0.1:  # no element around the article
            article = "".join(re.sub(r"^<\w+", r"\g<0> data-content", part(BODY)) for _ in range(rng.randint(1, 9)))
        else:
            article = form.format(k="data-content", x=body)
        before = [sometimes(NOTICE, 0.3), sometimes(HEADER, 0.5), sometimes(MENU, 0.8), sometimes(FORM, 0.2), sometimes(ADVERT, 0.4)]
        after = [sometimes(SHARE, 0.3), sometimes(SIDEBAR, 0.5), sometimes(COMMENTS, 0.35), sometimes(ADVERT, 0.3), sometimes(FORM, 0.2), sometimes(HIDDEN, 0.1), sometimes(FOOTER, 0.8), sometimes(NOTICE, 0.2)]
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>" + rng.choice(AROUND).format(x="".join(before) + article + "".join(after)) + "</body></html>")
    return pages
