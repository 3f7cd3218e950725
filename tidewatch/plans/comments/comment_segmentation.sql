-- Each comment cut by longest match.
-- uses: longest_match_tokens
SELECT msg_id, tokens, len(tokens)::INTEGER AS token_count FROM longest_match_tokens WHERE feed = 'comments'
