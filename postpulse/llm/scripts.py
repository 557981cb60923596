"""Unicode scripts that need special handling during word tokenization."""

# Regex character class for the Unicode blocks of scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    "["
    "\u0e00-\u109f"  # Thai, Lao, Tibetan, Myanmar
    "\u1780-\u17ff"  # Khmer
    "\u3040-\u30ff"  # Hiragana, Katakana
    "\u3400-\u9fff"  # Han
    "\uf900-\ufaff"  # Han, compatibility forms
    "\uff66-\uff9f"  # Half-width Katakana
    "\U00020000-\U000323af"  # Han, extensions
    "]"
)
