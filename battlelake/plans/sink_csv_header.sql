-- @include team_card_table
