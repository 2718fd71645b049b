import time

from orderwash.llm import line_rules, main_text

GOOD = " ".join(f"word{i}" for i in range(30)) + "."


def test_counts_of_a_text():
    text = f"{GOOD}\n{GOOD}\n\n \nA # b $ c."
    words, chars, symbols, repeats, repeated, _, failed, kept, _ = line_rules.judge(text)
    assert (words, chars, symbols, repeats, repeated) == (65, len("".join(text.split())), 2, 1, 60)
    assert failed and not kept


def test_bad_lines_go_and_texts_that_lose_too_much_are_rejected(odd_docs, no_docs):
    good = "\n".join(" ".join(f"w{i}x{k}" for i in range(20)) + "." for k in range(5))
    menu = " | ".join(f"item{i}" for i in range(30))
    *_, kept, cleaned = line_rules.judge(f"{good}\n{menu}\nAll rights reserved.")
    assert kept and cleaned == good
    assert not line_rules.judge(f"{good}\n" + "\n".join(f"{k} {menu}" for k in range(5)))[-2]
    assert line_rules.judge("")[:6] == (0,) * 6
    assert line_rules.judge_documents(odd_docs).count() == odd_docs.count()
    assert line_rules.judge_documents(no_docs).count() == 0


def test_article_without_its_surroundings(spark):
    # made up for the test
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="sidebar"><p>Other stories, many of them, are listed here.</p></div>
      <article><h1>A  title</h1><p>First, a long &amp; winding paragraph, with commas.<br>More.<p>Second one,
      <a href="x">with a link</a>.</p><ul><li>one<li>two</ul></article>
      <div id="comments"><p>Nice post, thanks, really, a lot, to all of you!</p></div>
      <form><p>Subscribe, please, to our long letter.</p></form><footer>&copy; me</footer>"""
    want = "A title\nFirst, a long & winding paragraph, with commas. More.\nSecond one, with a link.\none\ntwo"
    assert main_text.main_text(page) == want
    plain = page.replace("<article>", '<div class="text">').replace("</article>", "</div>")
    assert main_text.main_text(plain) == want
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <b off"), (5, "u", "a < b &am")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got][:3] == [want, "", ""]
    assert all(r.n_chars == len(r.text) for r in got)


def test_short_siblings_of_the_article_stay():
    # made up for the test
    long = "Words of a story, one after another, until the paragraph is long enough. "
    page = f"""<div><h1>Title</h1><p>Short intro.</p><div class="body">{f"<p>{long * 3}</p>" * 4}</div>
      <section><p>Last words.</p></section><ul><li><a href="x">Another story</a></li></ul>
      <article class="comment"><p>{long * 9}</p></article></div>"""
    lines = main_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "Short intro."] and lines[-1] == "Last words." and len(lines) == 7


def test_article_inside_a_form_or_a_named_wrapper():
    # made up for the test
    story = "<h1>Title</h1>" + "<p>Words of a story, one after another, until it is long enough.</p>" * 5
    side = """<div class="sidebar"><p>Other stories, many of them, are listed here.</p></div><label>Your name</label>
      <form class="search"><p>Search, if you like, all of our pages.</p></form>"""
    comments = f"""<div id="comments">{"<p>Nice post, thanks, really, a lot, to all of you!</p>" * 20}</div>"""
    want = main_text.main_text(f"<article>{story}</article>")
    assert want.count("\n") == 5
    for kind in ("article", "main", "div"):
        for start, end in (('<form id="aspnetForm">', "</form>"), ('<form><div class="content-sidebar-wrap">', "</div></form>"),
                           ('<form><div class="has-sidebar">', "</div></form>")):
            assert main_text.main_text(f"<body>{start}<{kind}>{story}</{kind}>{side}{end}{comments}</body>") == want
    titled = story.replace("<h1>Title</h1>", '<div class="article-header"><h1>Title</h1></div>')
    assert main_text.main_text(f"<article>{titled}</article>") == main_text.main_text(f"<div>{titled}</div>") == want
    teasers = '<div class="related"><article><p>Another story, a short one.</p></article></div>'
    assert main_text.main_text(f'<div class="has-sidebar"><div>{story}</div>{teasers}</div>') == want
    assert main_text.main_text(f"<div>{story}</div>{teasers}{comments}") == want


def test_text_beside_the_best_container_stays():
    # made up for the test
    line = "Words of a story that goes on until the line is long enough."
    page = f"""<body><div><a href="/">Home</a> | <a href="/all">All our stories</a><div>{f"<p>{line}</p>" * 10}</div>
      Loose <b>words</b> between.<div><p>{line}</p></div><div><p><a href="x">{line}</a></p></div>The <i>end</i>.</div></body>"""
    assert main_text.main_text(page).split("\n") == [line] * 10 + ["Loose words between.", line, "The end."]


def test_deeply_nested_markup_takes_time_in_proportion():
    story = "Words of a story, deep inside."  # made up for the test
    start = time.process_time()
    for tag in ("div", "span"):
        assert main_text.main_text(f"<{tag}>x " * 20_000 + f"<p>{story}</p>" + "</i>" * 20_000).endswith(story)
    assert time.process_time() - start < 20  # with time growing by the square, it would be many minutes
