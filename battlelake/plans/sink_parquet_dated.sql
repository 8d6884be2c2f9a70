-- @include battle_card_table
