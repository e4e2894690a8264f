SELECT * FROM linear_credit
