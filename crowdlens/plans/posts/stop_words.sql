-- The words that never become keywords.
SELECT unnest(string_split(
    'and are but can could did does for from had has have may not she should that the they this '
    || 'was will with would you', ' ')) AS word
