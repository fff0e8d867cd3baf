SELECT * FROM rule_backtest
