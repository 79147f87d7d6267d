WITH {{grid_items}}, {{odds_history}}
SELECT run_id, scraped_at, country, league, item_pos, home, away, market, selection, line, price_text, price FROM priced
