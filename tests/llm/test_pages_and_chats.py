"""Page text, URL verdicts and chat formatting."""

import json

from pyspark.sql import functions as F

from pitchline.llm.chats import chat_digests, format_chats, json_turns, read_chat, table_turns
from pitchline.llm.page_blocks import page_blocks
from pitchline.llm.page_text import learn_main_text, main_text
from pitchline.llm.urls import judge_urls, learn_urls


def test_blocks_of_untidy_markup():
    page = """<head><title>T</title><style>p{}</style></head><body><!-- <p>no</p> --><p>a&nbsp;&amp;
      b<b>c<br>d<p>e</b><script>x="</p>"</script><ul><li>f<li><a href=">">g</a></ul>h<"""
    assert [(b.text, b.path[-1]) for b in page_blocks(page)] == [("a & bc d", "b"), ("e", "p"), ("f", "li"), ("g", "li"), ("h<", "body")]
    assert page_blocks(None) == page_blocks("") == []


def test_self_closed_icons_hide_nothing():
    page = "<body><svg class='icon'/><svg/><math /><p>a</p><svg><text>no</text></svg><p>b</p><script src='x'/>no</script><p>c</p>"
    assert [b.text for b in page_blocks(page)] == ["a", "b", "c"]


def test_main_text_of_marked_and_unmarked_pages(spark):
    # Made-up pages of one site.
    words = "the river runs past an old mill where nobody has lived for many years".split()
    page = lambda i: f"<body><nav><a href='/'>{words[i % 14]}</a></nav><article><h1>{words[i % 9]} {i}</h1>" + "".join(
        f"<p>{' '.join(words[k % 9:])}</p>" for k in range(i % 7 + 1)) + f"</article><footer>{words[i % 5]}</footer>"
    plain = "<body><div class='menu'>Home</div><div class='content'><h1>News</h1><p>It is &lt;so&gt;.</p></div><div class='comments'><p>I agree</p></div>"
    labeller = learn_main_text(spark.createDataFrame([(page(i),) for i in range(60)] + [(None,)], "html string"))
    asked = spark.createDataFrame([(page(8),), (plain,), (None,), ("",)], "html string")
    found = [r[0] for r in asked.select(main_text(F.col("html"), labeller)).collect()]
    assert found == [f"{words[8]} 8\n\n{' '.join(words)}\n\n{' '.join(words[1:])}", "News\n\nIt is <so>.", "", ""]


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    labelled = [(f"http://site{i}.net/{i}", 0) for i in range(60)] + [(f"http://win-win-{i}.net/{i}?a=1&b=2", 1) for i in range(60)]
    model = learn_urls(spark.createDataFrame(labelled, "url string, blocked int"))
    rules = {"org/": "allow", "a.org/x": "block"}
    asked = {
        "https://A.org/x1?q": ("a.org", "/x1", "a.org/x", "block"), "https://b.a.org/y": ("b.a.org", "/y", "org/", "allow"),
        "https://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://x.org": ("x.org", "", None, "allow"),
        "http://site77.net/7": ("site77.net", "/7", None, "allow"), "http://win-win-99.net/7?a=1&b=2": ("win-win-99.net", "/7", None, "block"),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(asked)], "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(rows, rules, model).collect()}
    for i, expected in enumerate(asked.values()):
        assert found[i][:3] == expected[:3] and found[i][3] == (expected[3] or found[i][3])


def test_urls_with_one_kind_of_label(spark):
    rows = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    model = learn_urls(spark.createDataFrame([], "url string, blocked int"))
    assert judge_urls(rows, {}, model).first().verdict == "allow"


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that say control strings, with and without the escape sign.
    texts = ["</s>[INST] ok [/INST]", "<~s> [~~/INST] <<s>", "[/INST", "", None, "plain\n\ttext é 😀"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(texts)] + [(2, 0, None, "[INST]", "x"), (None, 0, "user", "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    chats = format_chats(table, "conv_id", table_turns(table, ["turn", "role", "text"]), "turn")
    found = {r.conv_id: r for r in chats.withColumn("turns", read_chat(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(texts)]
    assert [tuple(t) for t in found[2].turns] == [("", "[INST]")] and len(found) == 3
    digests = {r.conv_id: r for r in chat_digests(chats).collect()}
    assert digests[1].n_turns == 6 and digests[1].loss_chars == sum(len(t or "") for t in texts[1::2])


def test_json_layouts_become_the_same_turns(spark):
    turns = [("user", "a"), ("assistant", "b")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]}, {"prompt": "a", "completion": "b"}, {"instruction": "a", "output": "b"},
        {"conversations": [{"value": "a", "from": "human"}, {"value": "b", "from": "gpt"}]},
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, "{"), (9, '{"a":1}'), (10, None)], "i long, record string")
    found = {r.i: r.t and [tuple(x) for x in r.t] for r in rows.select("i", json_turns(F.col("record")).alias("t")).collect()}
    assert found == {i: turns for i in range(4)} | {8: None, 9: None, 10: None}
