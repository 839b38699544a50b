"""Clean and tokenize English text."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import array, lower, regexp_replace, rtrim, split, when

# Cleaning removes markup tags and any character other than a letter or space. The A-z range also keeps the six
# ASCII symbols between Z and a ([ \ ] ^ _ and `); the strict pattern removes those too.
NOISE_PATTERN = "<[^>]*>|[^a-zA-z ]"
STRICT_NOISE_PATTERN = "<[^>]*>|[^a-zA-Z ]"

# Spark ML's 181 default English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now i'll
    you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
    won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
""".split()


def clean_text(text: Column, noise: str = NOISE_PATTERN) -> Column:
    """Remove all matches of ``noise``, then collapse repeated spaces. Does not trim or change case.

    ``noise`` is not matched starting at a letter or space: skipping runs of those is several times faster.
    """
    cleaned_text = regexp_replace(text, f"([{ascii_letters} ]*)(?:{noise})?", "$1")
    return regexp_replace(cleaned_text, "  +", " ")


def split_words(cleaned_text: Column) -> Column:
    """Split cleaned text into lowercase tokens, matching Spark ML's Tokenizer. Null yields an empty array.

    As with Tokenizer, a leading space yields an empty first token and a trailing space is ignored. An empty
    string yields one empty token, and a single space yields none.
    """
    tokens = split(lower(rtrim(cleaned_text)), " ")
    return when(cleaned_text != " ", tokens).otherwise(array().cast("array<string>"))
